-- Revenue per exact campaign name.
SELECT campaign_name, coalesce(sum(revenue), 0.0) AS revenue
FROM campaign_metrics WHERE campaign_name IS NOT NULL GROUP BY campaign_name
