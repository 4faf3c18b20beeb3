-- requires: quality_report
SELECT failed = 0 AS success, CAST(10 AS BIGINT) AS evaluated, passed, failed,
       CAST(passed AS DOUBLE) / 10 * 100 AS success_percent
FROM (
    SELECT CAST(count(*) FILTER (WHERE success) AS BIGINT) AS passed,
           CAST(10 - count(*) FILTER (WHERE success) AS BIGINT) AS failed
    FROM quality_report
    WHERE table_name = 'daily_stock_summary'
      AND rule IN ('suite_not_null', 'volume_min', 'return_bounds', 'high_ge_low', 'high_ge_close')
) s
