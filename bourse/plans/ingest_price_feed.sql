SELECT CAST((TRY_CAST(substr(date, 1, 10) AS DATE) - DATE '1970-01-01') AS BIGINT) * 86400000 AS date,
       ticker,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(volume) THEN NULL ELSE CAST(trunc(volume) AS BIGINT) END AS volume,
       epoch_us(fetched_at) AS ingested_at
FROM price_feed
WHERE error IS NULL AND date IS NOT NULL
  AND ticker IN (SELECT ticker FROM ticker_universe)
  AND TRY_CAST(substr(date, 1, 10) AS DATE) BETWEEN CAST(fetched_at AS DATE) - 29 AND CAST(fetched_at AS DATE)
