-- requires: silver_prices, silver_news
WITH kinds AS (SELECT unnest(['week', 'month', 'year']) AS period),
bars AS (
    SELECT ticker, period, CAST(date_trunc(period, date) AS DATE) AS period_start, count(*) AS n_bars,
           (array_agg(open ORDER BY date))[1] AS open, max(high) AS high, min(low) AS low,
           (array_agg(close ORDER BY date DESC))[1] AS close, CAST(sum(volume) AS BIGINT) AS volume
    FROM silver_prices, kinds GROUP BY ALL
)
SELECT *, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) * 100 AS return_pct,
       (SELECT count(*) FROM silver_news n
        WHERE n.ticker = bars.ticker AND CAST(date_trunc(bars.period, n.published_date) AS DATE) = bars.period_start) AS article_count
FROM bars WINDOW w AS (PARTITION BY ticker, period ORDER BY period_start)
