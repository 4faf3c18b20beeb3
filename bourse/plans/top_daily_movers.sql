-- requires: silver_prices
SELECT date, CAST(rn AS INTEGER) AS rank, ticker, daily_return_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY daily_return_pct DESC, ticker ASC) AS rn
    FROM silver_prices WHERE daily_return_pct IS NOT NULL
) s
WHERE rn <= 5
