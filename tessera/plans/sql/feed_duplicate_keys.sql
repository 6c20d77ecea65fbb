-- Surplus rows and repeated campaign ids per vendor; NULL is one value.
WITH f AS (
  SELECT upper(substr(split_part(source_file, '_', 1), 1, 1)) || lower(substr(split_part(source_file, '_', 1), 2)) AS vendor,
         campaign_id, product, impressions, clicks,
         CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend, conversions
  FROM ad_feed_rows),
k AS (SELECT vendor, campaign_id, count(*) AS n FROM f GROUP BY vendor, campaign_id)
SELECT vendor, sum(n) - count(*) AS surplus_rows, count(*) FILTER (WHERE n > 1) AS repeated_values
FROM k GROUP BY vendor
