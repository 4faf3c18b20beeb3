-- requires: news_volume
SELECT ticker, date, article_count, sources FROM news_volume
