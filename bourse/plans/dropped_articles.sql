-- requires: stage_news
SELECT ticker, url, title, ingested_at,
       CASE WHEN rn > 1 THEN 'superseded' WHEN title IS NULL OR trim(title, ' ') = '' THEN 'no_title' ELSE 'removed' END AS reason
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, url
        ORDER BY ingested_at DESC NULLS LAST, title DESC NULLS LAST, description DESC NULLS LAST,
                 source DESC NULLS LAST, published_at DESC NULLS LAST) AS rn
    FROM stage_news
) v
WHERE rn > 1 OR title IS NULL OR trim(title, ' ') = '' OR title = '[Removed]'
