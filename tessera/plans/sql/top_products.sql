-- Five vendor and product pairs with the most conversions.
WITH f AS (
  SELECT upper(substr(split_part(source_file, '_', 1), 1, 1)) || lower(substr(split_part(source_file, '_', 1), 2)) AS vendor,
         campaign_id, product, impressions, clicks,
         CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend, conversions
  FROM ad_feed_rows),
c AS (SELECT * FROM f WHERE campaign_id IS NOT NULL AND coalesce(spend >= 0, false) AND coalesce(impressions > 0, false)),
s AS (SELECT vendor, product, CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions
      FROM c WHERE product IS NOT NULL GROUP BY vendor, product)
SELECT CAST(row_number() OVER (ORDER BY conversions DESC, vendor, product) AS INTEGER) AS rank, vendor, product, conversions
FROM s ORDER BY rank LIMIT 5
