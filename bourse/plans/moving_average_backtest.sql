-- requires: ticker_performance
WITH numbered AS (
    SELECT *, row_number() OVER w AS n, lead(close) OVER w AS next_close
    FROM ticker_performance WHERE close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
bars AS (SELECT *, n >= 30 AND next_close IS NOT NULL AND avg_close_7d > avg_close_30d AS held FROM numbered),
marked AS (SELECT *, held AND NOT lag(held, 1, false) OVER (PARTITION BY ticker ORDER BY date) AS begins FROM bars)
SELECT ticker, min(date) AS start_date, max(date) AS end_date,
       (coalesce(product(next_close / close) FILTER (held), 1) - 1) * 100 AS strategy_return_pct,
       (arg_max(close, date) / arg_min(close, date) - 1) * 100 AS hold_return_pct,
       count(*) FILTER (held) AS n_held, count(*) FILTER (begins) AS n_trades
FROM marked WHERE n >= 30 GROUP BY ticker HAVING count(*) > 1
