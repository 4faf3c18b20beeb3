-- requires: stage_news
SELECT ticker,
       trim(source, ' ') AS source, trim(title, ' ') AS title,
       trim(description, ' ') AS description, trim(url, ' ') AS url,
       published_at, ingested_at, CAST(published_at AS DATE) AS published_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, url
        ORDER BY ingested_at DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST,
                 source DESC NULLS LAST, published_at DESC NULLS LAST) AS rn
    FROM stage_news
) v
WHERE rn = 1 AND title IS NOT NULL AND trim(title, ' ') <> '' AND title <> '[Removed]'
