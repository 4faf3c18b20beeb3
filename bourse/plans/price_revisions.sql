-- requires: stage_prices
SELECT ticker, date, count(*) AS n_versions,
       count(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}) AS n_variants,
       min(close) AS min_close, max(close) AS max_close
FROM stage_prices GROUP BY ticker, date
HAVING count(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume}) > 1
