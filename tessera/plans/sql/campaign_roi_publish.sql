-- Sums per month, platform and campaign name without case and spacing, over distinct rows.
SELECT date_trunc('month', date)::DATE AS month, platform,
       lower(trim(regexp_replace(campaign_name, ' +', ' ', 'g'), ' ')) AS campaign,
       coalesce(sum(spend), 0) AS spend, coalesce(sum(revenue), 0) AS revenue, sum(conversions) AS conversions,
       (coalesce(sum(revenue), 0) - sum(spend)) / nullif(sum(spend), 0) AS roi,
       coalesce(sum(spend), 0) / nullif(sum(conversions), 0) AS cost_per_conversion
FROM (SELECT DISTINCT * FROM campaign_metrics) WHERE campaign_name IS NOT NULL
GROUP BY 1, 2, 3
