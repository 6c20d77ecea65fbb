-- Totals per vendor over curated rows, highest spend first.
WITH f AS (
  SELECT upper(substr(split_part(source_file, '_', 1), 1, 1)) || lower(substr(split_part(source_file, '_', 1), 2)) AS vendor,
         campaign_id, product, impressions, clicks,
         CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend, conversions
  FROM ad_feed_rows),
c AS (SELECT * FROM f WHERE campaign_id IS NOT NULL AND coalesce(spend >= 0, false) AND coalesce(impressions > 0, false))
SELECT vendor, CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       coalesce(sum(spend), 0.0) AS spend, CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions
FROM c GROUP BY vendor ORDER BY spend DESC, vendor
