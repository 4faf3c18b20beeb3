-- requires: daily_stock_summary
SELECT ticker, date, count(*) AS num_records FROM daily_stock_summary GROUP BY ticker, date HAVING count(*) > 1
