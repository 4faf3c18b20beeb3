-- requires: silver_prices, silver_news, daily_stock_summary, ticker_performance, news_volume
WITH listed AS (SELECT DISTINCT ticker FROM ticker_universe),
bad_rows AS (
    SELECT 'silver_prices' AS table_name, date AS day, unnest([
        {'rule': 'not_null', 'column_name': 'ticker', 'bad': ticker IS NULL}, {'rule': 'not_null', 'column_name': 'date', 'bad': date IS NULL},
        {'rule': 'not_null', 'column_name': 'close', 'bad': close IS NULL}]) AS c FROM silver_prices
    UNION ALL SELECT 'silver_news', published_date, unnest([
        {'rule': 'not_null', 'column_name': 'ticker', 'bad': ticker IS NULL}, {'rule': 'not_null', 'column_name': 'title', 'bad': title IS NULL},
        {'rule': 'not_null', 'column_name': 'url', 'bad': url IS NULL}]) FROM silver_news
    UNION ALL SELECT 'daily_stock_summary', date, unnest([
        {'rule': 'not_null', 'column_name': 'ticker', 'bad': ticker IS NULL}, {'rule': 'not_null', 'column_name': 'date', 'bad': date IS NULL},
        {'rule': 'not_null', 'column_name': 'close', 'bad': close IS NULL},
        {'rule': 'accepted_values', 'column_name': 'ticker', 'bad': ticker NOT IN (SELECT ticker FROM listed)},
        {'rule': 'positive_close', 'column_name': 'close', 'bad': close <= 0},
        {'rule': 'unique_key', 'column_name': 'ticker,date', 'bad': row_number() OVER (PARTITION BY ticker, date) = 2},
        {'rule': 'suite_not_null', 'column_name': 'open', 'bad': open IS NULL}, {'rule': 'suite_not_null', 'column_name': 'high', 'bad': high IS NULL},
        {'rule': 'suite_not_null', 'column_name': 'low', 'bad': low IS NULL}, {'rule': 'suite_not_null', 'column_name': 'close', 'bad': close IS NULL},
        {'rule': 'suite_not_null', 'column_name': 'volume', 'bad': volume IS NULL}, {'rule': 'suite_not_null', 'column_name': 'ticker', 'bad': ticker IS NULL},
        {'rule': 'volume_min', 'column_name': 'volume', 'bad': volume < 0},
        {'rule': 'return_bounds', 'column_name': 'daily_return_pct', 'bad': daily_return_pct NOT BETWEEN -50 AND 50},
        {'rule': 'high_ge_low', 'column_name': 'high,low', 'bad': high < low},
        {'rule': 'high_ge_close', 'column_name': 'high,close', 'bad': high < close}]) FROM daily_stock_summary
    UNION ALL SELECT 'ticker_performance', date, unnest([
        {'rule': 'not_null', 'column_name': 'ticker', 'bad': ticker IS NULL}, {'rule': 'not_null', 'column_name': 'date', 'bad': date IS NULL},
        {'rule': 'accepted_values', 'column_name': 'ticker', 'bad': ticker NOT IN (SELECT ticker FROM listed)}]) FROM ticker_performance
    UNION ALL SELECT 'news_volume', date, unnest([
        {'rule': 'not_null', 'column_name': 'ticker', 'bad': ticker IS NULL}, {'rule': 'not_null', 'column_name': 'date', 'bad': date IS NULL},
        {'rule': 'not_null', 'column_name': 'article_count', 'bad': article_count IS NULL},
        {'rule': 'accepted_values', 'column_name': 'ticker', 'bad': ticker NOT IN (SELECT ticker FROM listed)}]) FROM news_volume
)
SELECT table_name, c.rule AS rule, c.column_name AS column_name, CAST(date_trunc('month', day) AS DATE) AS month,
       count(*) AS n_rows, count(*) FILTER (c.bad) AS n_bad
FROM bad_rows GROUP BY ALL
