-- requires: daily_stock_summary
SELECT ticker, date, open, high, low, close, volume, daily_return_pct, price_range, news_article_count FROM daily_stock_summary
