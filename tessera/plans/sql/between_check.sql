-- Money values below zero, NULL and NaN ignored.
SELECT 'claim_lines' AS table_name, 'billed_amount' AS column_name, count(*) FILTER (WHERE billed_amount < 0) AS observed,
       count(*) FILTER (WHERE billed_amount < 0) = 0 AS passed FROM claim_lines
UNION ALL SELECT 'claim_lines', 'allowed_amount', count(*) FILTER (WHERE allowed_amount < 0), count(*) FILTER (WHERE allowed_amount < 0) = 0 FROM claim_lines
UNION ALL SELECT 'claim_lines', 'paid_amount', count(*) FILTER (WHERE paid_amount < 0), count(*) FILTER (WHERE paid_amount < 0) = 0 FROM claim_lines
UNION ALL SELECT 'ad_feed_rows', 'spend', count(*) FILTER (WHERE NOT isnan(spend) AND spend < 0),
       count(*) FILTER (WHERE NOT isnan(spend) AND spend < 0) = 0 FROM ad_feed_rows
