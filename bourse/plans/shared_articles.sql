-- requires: silver_news
SELECT url, count(DISTINCT ticker) AS n_tickers, list_sort(list(DISTINCT ticker)) AS tickers
FROM silver_news WHERE url IS NOT NULL AND url <> ''
GROUP BY url HAVING count(DISTINCT ticker) >= 2
