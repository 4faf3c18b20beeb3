-- requires: latest_snapshot
SELECT ticker,
       '$' || printf('%.2f', close) AS close_text,
       CASE WHEN change_pct IS NULL OR change IS NULL THEN NULL
            ELSE '$' || printf('%+.2f', change) || ' (' || printf('%+.2f', change_pct) || '%)' END AS change_text,
       format('{:,}', volume) AS volume_text,
       '$' || printf('%.2f', price_range) AS range_text,
       news_article_count AS news_count
FROM latest_snapshot
