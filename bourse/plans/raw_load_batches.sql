SELECT ticker, make_timestamp(ingested_at) AS loaded_at, count(*) AS n_rows,
       CAST(DATE '1970-01-01' + CAST(floor(min(date) / 86400000.0) AS INTEGER) AS DATE) AS first_date,
       CAST(DATE '1970-01-01' + CAST(floor(max(date) / 86400000.0) AS INTEGER) AS DATE) AS last_date,
       count(*) FILTER (WHERE volume IS NULL OR volume <= 0 OR close IS NULL) AS n_unusable
FROM price_bars GROUP BY ticker, ingested_at
