SELECT ticker, date, open, high, low, close, volume,
       CAST(round(CAST((close - open) / nullif(open, 0) * 100 AS DECIMAL(28, 9)), 4) AS DOUBLE) AS daily_return_pct,
       CAST(round(CAST(high - low AS DECIMAL(28, 9)), 4) AS DOUBLE) AS price_range,
       ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY ingested_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM (
        SELECT ticker, CAST(DATE '1970-01-01' + CAST(floor(date / 86400000.0) AS INTEGER) AS DATE) AS date,
               open, high, low, close, volume, make_timestamp(ingested_at) AS ingested_at
        FROM price_bars
        WHERE ingested_at <= 1735689600000000
    ) staged
) v
WHERE rn = 1 AND volume > 0 AND close IS NOT NULL
