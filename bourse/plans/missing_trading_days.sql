-- requires: silver_prices
SELECT d.ticker, CAST(d.day AS DATE) AS date
FROM (
    SELECT ticker, unnest(generate_series(min(date) + INTERVAL 1 DAY, max(date) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day
    FROM silver_prices GROUP BY ticker HAVING max(date) - min(date) > 1
) d
WHERE dayofweek(d.day) NOT IN (0, 6)
  AND NOT EXISTS (SELECT 1 FROM silver_prices p WHERE p.ticker = d.ticker AND p.date = CAST(d.day AS DATE))
