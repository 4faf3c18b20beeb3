-- requires: daily_stock_summary
SELECT ticker, date, close, prev_close, close - prev_close AS change,
       CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close * 100 END AS change_pct,
       volume, price_range, news_article_count
FROM (
    SELECT *, coalesce(lag(close) OVER (PARTITION BY ticker ORDER BY date), close) AS prev_close,
           row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
    FROM daily_stock_summary
) s
WHERE rn = 1
