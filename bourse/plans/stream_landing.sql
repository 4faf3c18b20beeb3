-- requires: ingest_price_feed, ingest_news_responses
WITH landed AS (
    SELECT 'price' AS feed, CAST(fetched_at AS DATE) AS run_date FROM price_feed
    UNION ALL SELECT 'news', CAST(fetched_at AS DATE) FROM news_responses
), appended AS (
    SELECT 'price' AS feed, ingested_at FROM ingest_price_feed
    UNION ALL SELECT 'news', ingested_at FROM ingest_news_responses
), counts AS (
    SELECT feed, CAST(make_timestamp(ingested_at) AS DATE) AS run_date, count(*) AS n FROM appended GROUP BY ALL
)
SELECT feed, run_date, count(*) AS n_landed, coalesce(any_value(n), 0) AS n_appended, coalesce(any_value(n), 0) = 0 AS failed
FROM landed LEFT JOIN counts USING (feed, run_date) GROUP BY feed, run_date
