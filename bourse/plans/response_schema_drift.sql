WITH valid AS (SELECT row_number() OVER () AS id, CAST(fetched_at AS DATE) AS day, body FROM news_responses WHERE json_valid(body)),
found AS (
    SELECT valid.id, day, regexp_replace(regexp_replace(t.fullkey, '\[[0-9]+\]', '[]', 'g'), '^\$\.?', '') AS path,
           CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                       WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
    FROM valid, json_tree(valid.body) t
)
SELECT path, type, min(day) AS first_seen, max(day) AS last_seen, count(DISTINCT id) AS n_responses, count(*) AS n_values
FROM found WHERE path <> '' GROUP BY ALL
