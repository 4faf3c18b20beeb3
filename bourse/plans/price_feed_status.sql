-- requires: ingest_price_feed
WITH requested AS (
    SELECT CAST(fetched_at AS DATE) AS run_date, ticker,
           first(error ORDER BY fetched_at DESC, error ASC) FILTER (WHERE error IS NOT NULL) AS message
    FROM price_feed GROUP BY 1, 2
),
kept AS (
    SELECT CAST(make_timestamp(ingested_at) AS DATE) AS run_date, ticker, count(*) AS n_rows
    FROM ingest_price_feed GROUP BY 1, 2
)
SELECT r.run_date, r.ticker, coalesce(k.n_rows, 0) AS n_rows, coalesce(k.n_rows, 0) = 0 AS failed, r.message
FROM requested r LEFT JOIN kept k ON r.run_date = k.run_date AND r.ticker = k.ticker
