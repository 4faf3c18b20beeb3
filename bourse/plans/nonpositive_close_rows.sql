-- requires: daily_stock_summary
SELECT ticker, date, close FROM daily_stock_summary WHERE close <= 0
