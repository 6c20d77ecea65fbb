-- One-row quality summary of the curated table.
WITH f AS (
  SELECT upper(substr(split_part(source_file, '_', 1), 1, 1)) || lower(substr(split_part(source_file, '_', 1), 2)) AS vendor,
         campaign_id, product, impressions, clicks,
         CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend, conversions
  FROM ad_feed_rows),
c AS (SELECT * FROM f WHERE campaign_id IS NOT NULL AND coalesce(spend >= 0, false) AND coalesce(impressions > 0, false)),
n AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE vendor IS NULL) AS n1, count(*) FILTER (WHERE campaign_id IS NULL) AS n2,
         count(*) FILTER (WHERE product IS NULL) AS n3, count(*) FILTER (WHERE impressions IS NULL) AS n4,
         count(*) FILTER (WHERE clicks IS NULL) AS n5, count(*) FILTER (WHERE spend IS NULL) AS n6,
         count(*) FILTER (WHERE conversions IS NULL) AS n7,
         count(*) FILTER (WHERE vendor IS NOT NULL AND campaign_id IS NOT NULL AND product IS NOT NULL AND impressions IS NOT NULL
                          AND clicks IS NOT NULL AND spend IS NOT NULL AND conversions IS NOT NULL) AS complete_rows
  FROM c)
SELECT total_rows,
       CAST((n1 > 0)::INT + (n2 > 0)::INT + (n3 > 0)::INT + (n4 > 0)::INT + (n5 > 0)::INT + (n6 > 0)::INT + (n7 > 0)::INT AS INTEGER) AS columns_with_nulls,
       n1 + n2 + n3 + n4 + n5 + n6 + n7 AS null_cells,
       total_rows - (n1 + n2 + n3 + n4 + n5 + n6 + n7) AS valid_rows, complete_rows
FROM n
