WITH rows AS (
    SELECT *, CAST(make_timestamp(date * 1000) AS DATE) AS day, ingested_at < epoch_us(TIMESTAMP '2026-01-01') AS old FROM price_bars
)
SELECT date, ticker, open, high, low, close, volume, ingested_at
FROM rows
QUALIFY NOT old OR row_number() OVER (
    PARTITION BY old, ticker, day
    ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, date DESC
) = 1
