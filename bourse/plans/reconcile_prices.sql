-- requires: silver_prices, ingest_price_feed
WITH delivered AS (
    SELECT ticker, CAST(DATE '1970-01-01' + CAST(date / 86400000 AS INTEGER) AS DATE) AS date, open, high, low, close, volume,
           make_timestamp(ingested_at) AS ingested_at
    FROM ingest_price_feed
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY ingested_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) = 1
),
compared AS (
    SELECT d.ticker, d.date, s.ticker IS NULL AS missing, d.ingested_at AS delivered_at, s.ingested_at AS stored_at,
           list_filter([
               CASE WHEN d.open IS DISTINCT FROM s.open THEN 'open' END, CASE WHEN d.high IS DISTINCT FROM s.high THEN 'high' END,
               CASE WHEN d.low IS DISTINCT FROM s.low THEN 'low' END, CASE WHEN d.close IS DISTINCT FROM s.close THEN 'close' END,
               CASE WHEN d.volume IS DISTINCT FROM s.volume THEN 'volume' END], lambda c: c IS NOT NULL) AS names
    FROM delivered d LEFT JOIN silver_prices s ON d.ticker = s.ticker AND d.date = s.date
    WHERE d.volume > 0 AND d.close IS NOT NULL
)
SELECT ticker, date, CASE WHEN missing THEN 'missing' ELSE 'different' END AS kind,
       CASE WHEN missing THEN [] ELSE names END AS differing, delivered_at, stored_at
FROM compared WHERE missing OR len(names) > 0
