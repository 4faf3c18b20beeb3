-- requires: silver_prices
SELECT ticker, date, close, volume,
       CAST(round(CAST(avg(close) OVER w7 AS DECIMAL(28, 9)), 4) AS DOUBLE) AS avg_close_7d,
       CAST(round(CAST(avg(close) OVER w30 AS DECIMAL(28, 9)), 4) AS DOUBLE) AS avg_close_30d,
       CAST(sum(volume) OVER w7 AS BIGINT) AS total_volume_7d,
       CAST(round(CAST(avg(daily_return_pct) OVER w7 AS DECIMAL(28, 9)), 4) AS DOUBLE) AS avg_daily_return_7d
FROM silver_prices
WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
