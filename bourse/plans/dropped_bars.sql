-- requires: stage_prices
SELECT ticker, date, ingested_at,
       CASE WHEN rn > 1 THEN 'superseded' WHEN volume IS NULL OR volume <= 0 THEN 'no_volume' ELSE 'no_close' END AS reason
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY ingested_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM stage_prices
) v
WHERE rn > 1 OR volume IS NULL OR volume <= 0 OR close IS NULL
