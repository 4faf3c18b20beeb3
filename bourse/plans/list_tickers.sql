-- requires: daily_stock_summary
SELECT DISTINCT ticker FROM daily_stock_summary WHERE ticker IS NOT NULL
