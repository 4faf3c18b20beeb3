-- requires: silver_prices, silver_news, daily_stock_summary, ticker_performance, news_volume
WITH listed AS (SELECT DISTINCT ticker FROM ticker_universe),
summary AS (
    SELECT d.*, l.ticker IS NOT NULL AS is_listed
    FROM daily_stock_summary d LEFT JOIN listed l ON d.ticker = l.ticker
),
perf AS (
    SELECT p.*, l.ticker IS NOT NULL AS is_listed
    FROM ticker_performance p LEFT JOIN listed l ON p.ticker = l.ticker
),
volume AS (
    SELECT v.*, l.ticker IS NOT NULL AS is_listed
    FROM news_volume v LEFT JOIN listed l ON v.ticker = l.ticker
),
counts AS (
    SELECT 'silver_prices' AS table_name, 'not_null' AS rule, 'ticker' AS column_name, count(*) FILTER (WHERE ticker IS NULL) AS n_bad FROM silver_prices
    UNION ALL SELECT 'silver_prices', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM silver_prices
    UNION ALL SELECT 'silver_prices', 'not_null', 'close', count(*) FILTER (WHERE close IS NULL) FROM silver_prices
    UNION ALL SELECT 'silver_news', 'not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM silver_news
    UNION ALL SELECT 'silver_news', 'not_null', 'title', count(*) FILTER (WHERE title IS NULL) FROM silver_news
    UNION ALL SELECT 'silver_news', 'not_null', 'url', count(*) FILTER (WHERE url IS NULL) FROM silver_news
    UNION ALL SELECT 'daily_stock_summary', 'not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'not_null', 'close', count(*) FILTER (WHERE close IS NULL) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'accepted_values', 'ticker', count(*) FILTER (WHERE ticker IS NOT NULL AND NOT is_listed) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'positive_close', 'close', count(*) FILTER (WHERE close <= 0) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'unique_key', 'ticker,date',
        (SELECT count(*) FROM (SELECT ticker, date FROM summary GROUP BY ticker, date HAVING count(*) > 1) k)
    UNION ALL SELECT 'daily_stock_summary', 'suite_not_null', 'open', count(*) FILTER (WHERE open IS NULL) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'suite_not_null', 'high', count(*) FILTER (WHERE high IS NULL) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'suite_not_null', 'low', count(*) FILTER (WHERE low IS NULL) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'suite_not_null', 'close', count(*) FILTER (WHERE close IS NULL) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'suite_not_null', 'volume', count(*) FILTER (WHERE volume IS NULL) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'suite_not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'volume_min', 'volume', count(*) FILTER (WHERE volume < 0) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'return_bounds', 'daily_return_pct', count(*) FILTER (WHERE daily_return_pct < -50 OR daily_return_pct > 50) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'high_ge_low', 'high,low', count(*) FILTER (WHERE high < low) FROM summary
    UNION ALL SELECT 'daily_stock_summary', 'high_ge_close', 'high,close', count(*) FILTER (WHERE high < close) FROM summary
    UNION ALL SELECT 'ticker_performance', 'not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM perf
    UNION ALL SELECT 'ticker_performance', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM perf
    UNION ALL SELECT 'ticker_performance', 'accepted_values', 'ticker', count(*) FILTER (WHERE ticker IS NOT NULL AND NOT is_listed) FROM perf
    UNION ALL SELECT 'news_volume', 'not_null', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM volume
    UNION ALL SELECT 'news_volume', 'not_null', 'date', count(*) FILTER (WHERE date IS NULL) FROM volume
    UNION ALL SELECT 'news_volume', 'not_null', 'article_count', count(*) FILTER (WHERE article_count IS NULL) FROM volume
    UNION ALL SELECT 'news_volume', 'accepted_values', 'ticker', count(*) FILTER (WHERE ticker IS NOT NULL AND NOT is_listed) FROM volume
)
SELECT table_name, rule, column_name, CAST(n_bad AS BIGINT) AS n_bad, n_bad = 0 AS success FROM counts
