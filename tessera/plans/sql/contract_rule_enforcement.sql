-- Declared contract rules per vendor, freshness from the date in the file name.
WITH f AS (
  SELECT upper(substr(split_part(source_file, '_', 1), 1, 1)) || lower(substr(split_part(source_file, '_', 1), 2)) AS vendor,
         campaign_id, impressions, CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend,
         try_strptime(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1), '%Y-%m-%d') AS feed_ts
  FROM ad_feed_rows),
a AS (
  SELECT vendor, count(*) FILTER (WHERE campaign_id IS NULL) AS c1, count(*) FILTER (WHERE impressions IS NULL) AS c2,
         count(*) FILTER (WHERE spend IS NULL) AS c3, count(*) FILTER (WHERE spend < 0) AS c4,
         (epoch_us(TIMESTAMP '2024-07-01 00:00:00') - epoch_us(max(feed_ts))) / 3.6e9 AS age
  FROM f GROUP BY vendor)
SELECT vendor, 'not_null:campaign_id' AS rule, CAST(c1 AS DOUBLE) AS observed, c1 = 0 AS passed FROM a
UNION ALL SELECT vendor, 'not_null:impressions', c2, c2 = 0 FROM a
UNION ALL SELECT vendor, 'not_null:spend', c3, c3 = 0 FROM a
UNION ALL SELECT vendor, 'min_value:spend', c4, c4 = 0 FROM a
UNION ALL SELECT vendor, 'freshness', age, coalesce(age <= 24, false) FROM a
