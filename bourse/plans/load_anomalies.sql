WITH bars AS (
    SELECT 'price_bars' AS table_name, CAST(make_timestamp(ingested_at) AS DATE) AS load_date, CAST(count(*) AS DOUBLE) AS "*",
           avg(CAST(date IS NULL AS INTEGER)) AS date,
           avg(CAST(ticker IS NULL AS INTEGER)) AS ticker,
           avg(CAST(open IS NULL AS INTEGER)) AS open,
           avg(CAST(high IS NULL AS INTEGER)) AS high,
           avg(CAST(low IS NULL AS INTEGER)) AS low,
           avg(CAST(close IS NULL AS INTEGER)) AS close,
           avg(CAST(volume IS NULL AS INTEGER)) AS volume
    FROM price_bars GROUP BY load_date
),
articles AS (
    SELECT 'raw_articles' AS table_name, CAST(make_timestamp(ingested_at) AS DATE) AS load_date, CAST(count(*) AS DOUBLE) AS "*",
           avg(CAST(ticker IS NULL AS INTEGER)) AS ticker,
           avg(CAST(source IS NULL AS INTEGER)) AS source,
           avg(CAST(title IS NULL AS INTEGER)) AS title,
           avg(CAST(description IS NULL AS INTEGER)) AS description,
           avg(CAST(url IS NULL AS INTEGER)) AS url,
           avg(CAST(published_at IS NULL AS INTEGER)) AS published_at
    FROM raw_articles GROUP BY load_date
),
profile AS (
    FROM (UNPIVOT bars ON COLUMNS(* EXCLUDE (table_name, load_date)) INTO NAME column_name VALUE value)
    UNION ALL
    FROM (UNPIVOT articles ON COLUMNS(* EXCLUDE (table_name, load_date)) INTO NAME column_name VALUE value)
),
compared AS (
    SELECT *, list(value) OVER (PARTITION BY table_name, column_name ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS earlier
    FROM profile
)
SELECT table_name, load_date, column_name, value, CASE WHEN len(earlier) = 14 THEN list_avg(earlier) END AS usual_value,
       coalesce(len(earlier) = 14 AND CASE WHEN list_min(earlier) = list_max(earlier) THEN value <> list_min(earlier)
                ELSE abs(value - list_avg(earlier)) > 3 * list_stddev_samp(earlier) END, false) AS anomalous
FROM compared
