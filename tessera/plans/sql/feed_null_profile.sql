-- NULLs per vendor and contract column over raw feed rows.
WITH f AS (
  SELECT upper(substr(split_part(source_file, '_', 1), 1, 1)) || lower(substr(split_part(source_file, '_', 1), 2)) AS vendor,
         campaign_id, product, impressions, clicks,
         CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend, conversions
  FROM ad_feed_rows),
l AS (
  SELECT vendor, 'campaign_id' AS column_name, campaign_id IS NULL AS is_missing FROM f
  UNION ALL SELECT vendor, 'product', product IS NULL FROM f
  UNION ALL SELECT vendor, 'impressions', impressions IS NULL FROM f
  UNION ALL SELECT vendor, 'clicks', clicks IS NULL FROM f
  UNION ALL SELECT vendor, 'spend', spend IS NULL FROM f
  UNION ALL SELECT vendor, 'conversions', conversions IS NULL FROM f)
SELECT vendor, column_name, count(*) AS total_rows, count(*) FILTER (WHERE is_missing) AS null_count
FROM l GROUP BY vendor, column_name
