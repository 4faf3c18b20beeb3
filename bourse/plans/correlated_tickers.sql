-- requires: silver_prices
WITH r AS (SELECT ticker, date, daily_return_pct AS v FROM silver_prices WHERE daily_return_pct IS NOT NULL),
pairs AS (
    SELECT a.ticker, b.ticker AS peer, count(*) AS n_days, corr(a.v, b.v) AS correlation
    FROM r a JOIN r b ON a.date = b.date AND a.ticker <> b.ticker
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v)
)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 6) DESC, peer) AS INTEGER) AS rank, peer, n_days, correlation
FROM pairs
QUALIFY rank <= 5
