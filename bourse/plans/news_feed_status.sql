WITH r AS (
    SELECT CAST(fetched_at AS DATE) AS run_date, ticker, fetched_at, error, body,
           coalesce(json_valid(body), false) AS valid,
           coalesce(json_valid(body) AND json_extract_string(body, '$.status') = 'ok', false) AS ok
    FROM news_responses
),
m AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN error
                WHEN body IS NULL THEN 'empty response'
                WHEN NOT valid THEN 'response body is not valid JSON'
                ELSE coalesce(json_extract_string(body, '$.message'),
                              'status ' || coalesce(json_extract_string(body, '$.status'), 'missing')) END AS msg,
           CASE WHEN ok THEN coalesce(json_array_length(json_extract(body, '$.articles')), 0) ELSE 0 END AS n
    FROM r
)
SELECT run_date, ticker, CAST(sum(n) AS BIGINT) AS n_articles, NOT bool_or(ok) AS failed,
       CASE WHEN NOT bool_or(ok) THEN
           regexp_replace(first(msg ORDER BY fetched_at DESC, msg ASC) FILTER (WHERE NOT ok),
                          'nk-[A-Za-z0-9]+-[0-9a-fA-F]{32}', '***REDACTED***', 'g') END AS message
FROM m
GROUP BY run_date, ticker
