-- requires: silver_news
SELECT ticker, url, count(*) AS n_rows FROM silver_news GROUP BY ticker, url HAVING count(*) > 1
