-- requires: daily_stock_summary, close_changes
WITH bars AS (
    SELECT ticker, date, change_pct, news_article_count AS n, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place
    FROM daily_stock_summary JOIN close_changes USING (ticker, date)
),
bursts AS (
    SELECT b.ticker, b.place FROM bars b JOIN bars e ON e.ticker = b.ticker AND e.place BETWEEN b.place - 6 AND b.place - 1
    GROUP BY b.ticker, b.place, b.n HAVING count(*) = 6 AND b.n > max(e.n)
)
SELECT bars.ticker, CAST(bars.place - bursts.place AS INTEGER) AS bar_offset, count(*) AS n_bursts, avg(change_pct) AS mean_change_pct,
       (SELECT avg(u.change_pct) FROM bars u WHERE u.ticker = bars.ticker) AS usual_change_pct
FROM bursts JOIN bars ON bars.ticker = bursts.ticker AND bars.place BETWEEN bursts.place - 5 AND bursts.place + 5
WHERE change_pct IS NOT NULL GROUP BY bars.ticker, bar_offset
