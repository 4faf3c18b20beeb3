-- requires: silver_news
WITH toned AS (
    SELECT ticker, published_date AS date, regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS words,
           len(list_filter(words, lambda w: w IN ('rallies', 'jumps', 'climbs', 'surges', 'rebounds', 'higher', 'beat', 'upgrade')))
           - len(list_filter(words, lambda w: w IN ('slips', 'falls', 'tumbles', 'stalls', 'lower', 'cut', 'probe', 'lawsuit'))) AS tone
    FROM silver_news
)
SELECT ticker, date, count(*) AS n_articles, count(*) FILTER (WHERE tone > 0) AS n_positive,
       count(*) FILTER (WHERE tone < 0) AS n_negative, avg(sign(tone)) AS sentiment
FROM toned GROUP BY ticker, date
