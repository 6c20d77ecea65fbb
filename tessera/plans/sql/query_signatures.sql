-- Literal-masked, white-space-collapsed, lower-cased signature of every query text.
SELECT query_id,
       substr(lower(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(query_text, ''), '''[^'']*''', '?', 'g'),
                                                       '\b\d+\b', '?', 'g'), '\s+', ' ', 'g'))), 1, 300) AS signature
FROM query_log
