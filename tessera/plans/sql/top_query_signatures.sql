-- The ten most frequent signatures.
WITH s AS (
  SELECT substr(lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(query_text, ''), '''[^'']*''', '?', 'g'),
                                                         '\b\d+\b', '?', 'g'), '\s+', ' ', 'g'))), 1, 300) AS signature
  FROM query_log),
c AS (SELECT signature, count(*) AS queries FROM s GROUP BY signature)
SELECT CAST(row_number() OVER (ORDER BY queries DESC, signature) AS INTEGER) AS rank, signature, queries
FROM c ORDER BY rank LIMIT 10
