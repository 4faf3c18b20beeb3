-- requires: silver_news
SELECT ticker, CAST(rn AS INTEGER) AS rank, published_at, source, title, description, url, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker
        ORDER BY published_at DESC NULLS LAST, url ASC NULLS LAST, ingested_at DESC NULLS LAST) AS rn
    FROM silver_news
) s
WHERE rn <= 10
