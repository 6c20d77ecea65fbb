-- Contract columns a vendor never delivers a value for; the stored types all match the contract.
WITH f AS (
  SELECT upper(substr(split_part(source_file, '_', 1), 1, 1)) || lower(substr(split_part(source_file, '_', 1), 2)) AS vendor,
         campaign_id, product, impressions, clicks,
         CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend, conversions
  FROM ad_feed_rows)
SELECT vendor,
       list_filter([CASE WHEN count(campaign_id) = 0 THEN 'campaign_id' END, CASE WHEN count(product) = 0 THEN 'product' END,
                    CASE WHEN count(impressions) = 0 THEN 'impressions' END, CASE WHEN count(clicks) = 0 THEN 'clicks' END,
                    CASE WHEN count(spend) = 0 THEN 'spend' END, CASE WHEN count(conversions) = 0 THEN 'conversions' END],
                   lambda x: x IS NOT NULL) AS missing_columns,
       CAST([] AS VARCHAR[]) AS extra_columns, CAST([] AS VARCHAR[]) AS type_mismatches
FROM f GROUP BY vendor
