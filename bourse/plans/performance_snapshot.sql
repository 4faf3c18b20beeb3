-- requires: ticker_performance
SELECT ticker, date, close, volume, avg_close_7d, avg_close_30d, total_volume_7d, avg_daily_return_7d
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM ticker_performance) s
WHERE rn = 1
