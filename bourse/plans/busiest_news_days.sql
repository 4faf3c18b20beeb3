-- requires: news_volume
SELECT ticker, CAST(rn AS INTEGER) AS rank, date, article_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY article_count DESC, date DESC) AS rn
    FROM news_volume WHERE date IS NOT NULL
) s
WHERE rn <= 5
