-- requires: silver_prices
WITH answers AS (
    SELECT ticker, TRY_CAST(substr(date, 1, 10) AS DATE) AS day, CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS ratio,
           row_number() OVER (PARTITION BY ticker, day ORDER BY fetched_at DESC, ratio DESC NULLS LAST) AS n
    FROM price_feed WHERE error IS NULL AND date IS NOT NULL
),
factors AS (
    SELECT p.ticker, p.date, coalesce(product(a.ratio), 1.0) AS factor
    FROM silver_prices p LEFT JOIN answers a
        ON a.ticker = p.ticker AND a.n = 1 AND a.ratio > 0 AND a.day > CAST(p.ingested_at AS DATE)
    GROUP BY ALL
)
SELECT p.ticker, p.date, open / factor AS open, high / factor AS high, low / factor AS low, close / factor AS close, volume * factor AS volume, factor
FROM silver_prices p JOIN factors f ON p.ticker = f.ticker AND p.date = f.date
