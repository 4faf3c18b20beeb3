-- requires: news_volume, silver_prices
SELECT v.ticker, v.date, v.article_count FROM news_volume v
WHERE v.date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_prices p WHERE p.ticker = v.ticker AND p.date = v.date)
