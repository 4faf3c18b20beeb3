-- requires: silver_news
SELECT ticker, source, count(*) AS n_articles, min(published_date) AS first_date, max(published_date) AS last_date
FROM silver_news GROUP BY ticker, source
