-- Natural keys with more than one current dimension row.
SELECT 'member' AS dimension, member_natural_key AS natural_key, count(*) AS current_rows,
       list_sort(list(member_sid)) AS surrogate_keys
FROM members WHERE coalesce(is_current, true) GROUP BY member_natural_key HAVING count(*) > 1
UNION ALL
SELECT 'provider', provider_natural_key, count(*), list_sort(list(provider_sid))
FROM providers WHERE coalesce(is_current, true) GROUP BY provider_natural_key HAVING count(*) > 1
