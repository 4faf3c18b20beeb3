-- requires: daily_stock_summary, ticker_performance, news_volume
SELECT 'daily_stock_summary' AS table_name, ticker, count(*) AS n_rows FROM daily_stock_summary t
WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ticker_universe u WHERE u.ticker = t.ticker) GROUP BY ticker
UNION ALL
SELECT 'ticker_performance', ticker, count(*) FROM ticker_performance t
WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ticker_universe u WHERE u.ticker = t.ticker) GROUP BY ticker
UNION ALL
SELECT 'news_volume', ticker, count(*) FROM news_volume t
WHERE ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ticker_universe u WHERE u.ticker = t.ticker) GROUP BY ticker
