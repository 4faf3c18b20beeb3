-- requires: silver_prices
SELECT r.ticker, coalesce(s.n_bars, 0) AS n_bars, s.first_date, s.last_date, make_timestamp(r.last_us) AS last_loaded_at
FROM (SELECT ticker, max(ingested_at) AS last_us FROM price_bars GROUP BY ticker) r
LEFT JOIN (SELECT ticker, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date
           FROM silver_prices GROUP BY ticker) s ON r.ticker = s.ticker
