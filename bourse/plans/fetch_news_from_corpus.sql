-- requires: match_corpus_articles
SELECT ticker, doc_id, coalesce(source, 'Unknown') AS source, title, description, url,
       epoch_us(published_at) AS published_at, CAST(1798761599000000 AS BIGINT) AS ingested_at
FROM (
    SELECT m.ticker, c.*, row_number() OVER (PARTITION BY m.ticker ORDER BY c.published_at DESC, c.doc_id ASC) AS rn
    FROM match_corpus_articles m JOIN news_corpus c ON m.doc_id = c.doc_id
    WHERE c.published_at IS NOT NULL AND c.published_at <= TIMESTAMP '2026-12-31 23:59:59'
) s
WHERE rn <= 20
