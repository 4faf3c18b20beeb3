-- requires: silver_prices
SELECT ticker, date, close, prev_close, close - prev_close AS change,
       CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close * 100 END AS change_pct
FROM (
    SELECT *, coalesce(lag(close) OVER (PARTITION BY ticker ORDER BY date), close) AS prev_close
    FROM silver_prices
) s
