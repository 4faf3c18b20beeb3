WITH ok AS (
    SELECT ticker, fetched_at, body FROM news_responses
    WHERE ticker IN (SELECT ticker FROM ticker_universe)
      AND json_valid(body) AND json_extract_string(body, '$.status') = 'ok'
),
articles AS (
    SELECT ticker, fetched_at, unnest(json_extract(body, '$.articles[*]')) AS a FROM ok
),
fields AS (
    SELECT ticker, fetched_at, a, json_extract_string(a, '$.publishedAt') AS p FROM articles
)
SELECT ticker,
       CASE WHEN json_extract(a, '$.source.name') IS NULL THEN 'Unknown' ELSE json_extract_string(a, '$.source.name') END AS source,
       CASE WHEN json_extract(a, '$.title') IS NULL THEN '' ELSE json_extract_string(a, '$.title') END AS title,
       CASE WHEN json_extract(a, '$.description') IS NULL THEN '' ELSE json_extract_string(a, '$.description') END AS description,
       CASE WHEN json_extract(a, '$.url') IS NULL THEN '' ELSE json_extract_string(a, '$.url') END AS url,
       CASE WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|z|[+-]\d{2}:?\d{2})?')
            THEN epoch_us(TRY_CAST(CASE WHEN regexp_matches(p, '(Z|z|[+-]\d{2}:?\d{2})$') THEN p ELSE p || '+00:00' END AS TIMESTAMPTZ))
       END AS published_at,
       epoch_us(fetched_at) AS ingested_at
FROM fields
