WITH docs AS (
    SELECT doc_id, coalesce(title, '') AS title, coalesce(description, '') AS description
    FROM news_corpus
    WHERE (lower(lang) = 'en' OR starts_with(lower(lang), 'en-'))
      AND (regexp_matches(coalesce(title, ''), '(?i)(^|[^\p{L}\p{N}])stock([^\p{L}\p{N}]|$)')
           OR regexp_matches(coalesce(description, ''), '(?i)(^|[^\p{L}\p{N}])stock([^\p{L}\p{N}]|$)'))
),
aliases AS (
    SELECT ticker, unnest(string_split(company, ' OR ')) AS alias FROM ticker_universe
)
SELECT DISTINCT d.doc_id, a.ticker
FROM docs d JOIN aliases a
  ON contains(lower(d.title), lower(a.alias)) OR contains(lower(d.description), lower(a.alias))
WHERE regexp_matches(d.title, '(?i)(^|[^\p{L}\p{N}])\Q' || a.alias || '\E([^\p{L}\p{N}]|$)')
   OR regexp_matches(d.description, '(?i)(^|[^\p{L}\p{N}])\Q' || a.alias || '\E([^\p{L}\p{N}]|$)')
