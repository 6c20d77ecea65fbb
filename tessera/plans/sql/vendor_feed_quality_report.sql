-- Per-vendor quality report over raw feed rows.
WITH f AS (
  SELECT upper(substr(split_part(source_file, '_', 1), 1, 1)) || lower(substr(split_part(source_file, '_', 1), 2)) AS vendor,
         campaign_id, product, impressions, clicks,
         CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend, conversions
  FROM ad_feed_rows),
s AS (
  SELECT vendor, count(*) AS total_rows,
         count(*) FILTER (WHERE campaign_id IS NULL) AS n_campaign_id,
         count(*) FILTER (WHERE product IS NULL) AS n_product,
         count(*) FILTER (WHERE impressions IS NULL) AS n_impressions,
         count(*) FILTER (WHERE clicks IS NULL) AS n_clicks,
         count(*) FILTER (WHERE spend IS NULL) AS n_spend,
         count(*) FILTER (WHERE conversions IS NULL) AS n_conversions,
         count(*) - (count(DISTINCT campaign_id) + max(CASE WHEN campaign_id IS NULL THEN 1 ELSE 0 END)) AS duplicate_rows,
         count(*) FILTER (WHERE spend < 0) AS spend_negative,
         count(*) FILTER (WHERE impressions <= 0) AS impressions_nonpositive,
         count(*) FILTER (WHERE clicks > impressions) AS clicks_over_impressions
  FROM f GROUP BY vendor),
r AS (
  SELECT *, list_sort(list_filter([
           CASE WHEN n_campaign_id > 0 THEN 'campaign_id' END, CASE WHEN n_product > 0 THEN 'product' END,
           CASE WHEN n_impressions > 0 THEN 'impressions' END, CASE WHEN n_clicks > 0 THEN 'clicks' END,
           CASE WHEN n_spend > 0 THEN 'spend' END, CASE WHEN n_conversions > 0 THEN 'conversions' END],
           lambda x: x IS NOT NULL)) AS null_columns
  FROM s)
SELECT vendor, total_rows, null_columns, duplicate_rows, spend_negative, impressions_nonpositive, clicks_over_impressions,
       CAST(len(null_columns) + (duplicate_rows > 0)::INT + (spend_negative > 0)::INT + (impressions_nonpositive > 0)::INT
            + (clicks_over_impressions > 0)::INT AS INTEGER) AS issue_count,
       CASE WHEN len(null_columns) + (duplicate_rows > 0)::INT + (spend_negative > 0)::INT
                 + (impressions_nonpositive > 0)::INT + (clicks_over_impressions > 0)::INT = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM r
