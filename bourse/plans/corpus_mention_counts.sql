-- requires: match_corpus_articles
SELECT m.ticker, CAST(c.published_at AS DATE) AS date, count(DISTINCT m.doc_id) AS n_articles
FROM match_corpus_articles m JOIN news_corpus c ON m.doc_id = c.doc_id
WHERE c.published_at IS NOT NULL
GROUP BY m.ticker, CAST(c.published_at AS DATE)
