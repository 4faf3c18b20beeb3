-- requires: silver_prices, silver_news
SELECT p.ticker, p.date, p.open, p.high, p.low, p.close, p.volume, p.daily_return_pct, p.price_range,
       CAST(coalesce(n.news_article_count, 0) AS BIGINT) AS news_article_count, p.ingested_at
FROM silver_prices p
LEFT JOIN (
    SELECT ticker, published_date AS date, count(*) AS news_article_count
    FROM silver_news WHERE published_date IS NOT NULL
    GROUP BY ticker, published_date
) n ON p.ticker = n.ticker AND p.date = n.date
