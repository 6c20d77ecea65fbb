-- Curated rows: vendor plus the six contract columns of every valid feed row.
WITH f AS (
  SELECT upper(substr(split_part(source_file, '_', 1), 1, 1)) || lower(substr(split_part(source_file, '_', 1), 2)) AS vendor,
         campaign_id, product, impressions, clicks,
         CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend, conversions
  FROM ad_feed_rows),
c AS (SELECT * FROM f WHERE campaign_id IS NOT NULL AND coalesce(spend >= 0, false) AND coalesce(impressions > 0, false))
SELECT vendor, campaign_id, product, impressions, clicks, spend, conversions FROM c
