SELECT ticker,
       CAST(DATE '1970-01-01' + CAST(floor(date / 86400000.0) AS INTEGER) AS DATE) AS date,
       open, high, low, close, volume,
       make_timestamp(ingested_at) AS ingested_at
FROM price_bars
