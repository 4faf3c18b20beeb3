-- requires: silver_prices
WITH bars AS (
    SELECT ticker, date, close, (close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1) * 100 AS change
    FROM silver_prices WHERE close > 0 AND ticker IN (SELECT ticker FROM ticker_universe)
),
paired AS (SELECT *, avg(change) OVER (PARTITION BY date) AS market FROM bars),
falls AS (
    SELECT a.ticker, b.date, (1 - b.close / a.close) * 100 AS fall
    FROM bars a JOIN bars b ON a.ticker = b.ticker AND a.date < b.date AND b.close < a.close
),
deepest AS (SELECT ticker, fall, date FROM falls QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(fall, 9) DESC, date) = 1)
SELECT p.ticker, count(change) AS n_days, stddev_samp(change) AS volatility_pct,
       CASE WHEN min(market) FILTER (change IS NOT NULL) < max(market) FILTER (change IS NOT NULL) THEN regr_slope(change, market) END AS beta,
       coalesce(any_value(d.fall), 0) AS max_drawdown_pct, any_value(d.date) AS trough_date
FROM paired p LEFT JOIN deepest d ON p.ticker = d.ticker
GROUP BY p.ticker HAVING count(change) >= 30
