-- Five daily metric rows with the highest revenue.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, date, platform, campaign_name NULLS LAST) AS INTEGER) AS rank,
       date, platform, campaign_name, revenue
FROM campaign_metrics WHERE revenue IS NOT NULL
ORDER BY rank LIMIT 5
