-- requires: daily_stock_summary
SELECT ticker, date, close, news_article_count FROM daily_stock_summary
