-- requires: stage_prices
WITH days AS (
    SELECT DISTINCT CAST(make_timestamp(ingested_at) AS DATE) AS run_date FROM price_bars
),
versions AS (
    SELECT *, CAST(ingested_at AS DATE) AS load_day FROM stage_prices
),
cut AS (
    SELECT d.run_date, v.* FROM days d JOIN versions v ON v.load_day <= d.run_date
),
chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_date, ticker, date
            ORDER BY ingested_at DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST,
                     open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
        FROM cut
    ) r
    WHERE rn = 1 AND volume > 0 AND close IS NOT NULL
),
summary AS (
    SELECT run_date, ticker, open, high, low, close, volume,
           CAST(round(CAST((close - open) / nullif(open, 0) * 100 AS DECIMAL(28, 9)), 4) AS DOUBLE) AS daily_return_pct
    FROM chosen
),
flags AS (
    SELECT run_date, 'suite_not_null' AS rule, 'open' AS column_name, open IS NULL AS bad FROM summary
    UNION ALL SELECT run_date, 'suite_not_null', 'high', high IS NULL FROM summary
    UNION ALL SELECT run_date, 'suite_not_null', 'low', low IS NULL FROM summary
    UNION ALL SELECT run_date, 'suite_not_null', 'close', close IS NULL FROM summary
    UNION ALL SELECT run_date, 'suite_not_null', 'volume', volume IS NULL FROM summary
    UNION ALL SELECT run_date, 'suite_not_null', 'ticker', ticker IS NULL FROM summary
    UNION ALL SELECT run_date, 'volume_min', 'volume', coalesce(volume < 0, false) FROM summary
    UNION ALL SELECT run_date, 'return_bounds', 'daily_return_pct', coalesce(daily_return_pct < -50 OR daily_return_pct > 50, false) FROM summary
    UNION ALL SELECT run_date, 'high_ge_low', 'high,low', coalesce(high < low, false) FROM summary
    UNION ALL SELECT run_date, 'high_ge_close', 'high,close', coalesce(high < close, false) FROM summary
),
rules AS (SELECT DISTINCT rule, column_name FROM flags),
counts AS (
    SELECT run_date, rule, column_name, count(*) FILTER (WHERE bad) AS n_bad FROM flags GROUP BY ALL
)
SELECT d.run_date, r.rule, r.column_name, CAST(coalesce(c.n_bad, 0) AS BIGINT) AS n_bad, coalesce(c.n_bad, 0) = 0 AS success
FROM days d CROSS JOIN rules r
LEFT JOIN counts c ON c.run_date = d.run_date AND c.rule = r.rule AND c.column_name = r.column_name
