-- requires: silver_news
SELECT ticker, published_date AS date, count(*) AS article_count,
       coalesce(array_to_string(list_sort(list_distinct(list(source) FILTER (WHERE source IS NOT NULL))), ', '), '') AS sources,
       min(published_at) AS earliest_article, max(published_at) AS latest_article
FROM silver_news
GROUP BY ticker, published_date
