-- Rows and share per churn class in the training set.
WITH valid AS (
  SELECT account_id, CAST(event_time AS DATE) AS event_date, event_type, CAST(payload AS JSON) AS p
  FROM account_events
  WHERE event_time IS NOT NULL AND account_id IS NOT NULL AND event_type IS NOT NULL AND payload IS NOT NULL
    AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
), typed AS (
  SELECT account_id, event_date, event_type,
         CASE WHEN json_type(p, '$.api_calls') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(p, '$.api_calls') AS BIGINT) END AS api_calls,
         CASE WHEN json_type(p, '$.errors') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(p, '$.errors') AS BIGINT) END AS errors,
         CASE WHEN json_type(p, '$.latency_ms_p50') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(p, '$.latency_ms_p50') AS DOUBLE) END AS latency,
         CASE WHEN json_type(p, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(p, '$.amount') AS DOUBLE) END AS amount,
         CASE WHEN json_type(p, '$.status') = 'VARCHAR' THEN json_extract_string(p, '$.status') END AS status,
         CASE WHEN json_type(p, '$.severity') = 'VARCHAR' THEN json_extract_string(p, '$.severity') END AS severity
  FROM valid
), days AS (
  SELECT account_id, event_date,
         COALESCE(SUM(api_calls) FILTER (WHERE event_type = 'usage'), 0)::BIGINT AS api_calls,
         COALESCE(SUM(errors) FILTER (WHERE event_type = 'usage'), 0)::BIGINT AS errors,
         AVG(latency) FILTER (WHERE event_type = 'usage') AS latency_ms_p50_avg,
         COALESCE(SUM(amount) FILTER (WHERE event_type = 'billing_charge' AND status = 'succeeded'), 0)::DOUBLE AS amount_succeeded,
         COUNT(*) FILTER (WHERE event_type = 'billing_charge' AND status = 'failed') AS payment_failures,
         COUNT(*) FILTER (WHERE event_type = 'support_ticket') AS tickets,
         COALESCE(SUM(CASE severity WHEN 'low' THEN 1 WHEN 'med' THEN 2 WHEN 'high' THEN 3 ELSE 0 END)
                  FILTER (WHERE event_type = 'support_ticket'), 0)::BIGINT AS severity_points,
         COUNT(*) FILTER (WHERE event_type = 'cancel_request') AS cancels
  FROM typed
  GROUP BY account_id, event_date
), features AS (
SELECT account_id, event_date, api_calls, errors,
       CASE WHEN api_calls = 0 THEN 0.0 ELSE errors / api_calls END AS error_rate,
       latency_ms_p50_avg, amount_succeeded, payment_failures, tickets, severity_points, cancels
FROM days
), rolling AS (
SELECT account_id, event_date,
       SUM(api_calls) OVER (PARTITION BY account_id ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)::BIGINT AS api_calls_7d,
       SUM(api_calls) OVER w30::BIGINT AS api_calls_30d,
       SUM(payment_failures) OVER w30::BIGINT AS payment_failures_30d,
       SUM(tickets) OVER w30::BIGINT AS tickets_30d,
       SUM(severity_points) OVER w30::BIGINT AS severity_points_30d
FROM features
WINDOW w30 AS (PARTITION BY account_id ORDER BY event_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
), first_cancel AS (
  SELECT account_id, MIN(event_date) AS first_cancel FROM features WHERE cancels > 0 GROUP BY account_id
), churn AS (
SELECT f.account_id, f.event_date,
       CAST(EXISTS (SELECT 1 FROM features c WHERE c.account_id = f.account_id AND c.cancels > 0
                    AND c.event_date BETWEEN f.event_date + 1 AND f.event_date + 30) AS INTEGER) AS churn_30d
FROM features f LEFT JOIN first_cancel fc USING (account_id)
WHERE (fc.first_cancel IS NULL OR f.event_date < fc.first_cancel) AND f.event_date + 30 <= DATE '2024-06-30'
), revenue AS (
SELECT f.account_id, f.event_date,
       COALESCE((SELECT SUM(n.amount_succeeded) FROM features n WHERE n.account_id = f.account_id
                 AND n.event_date BETWEEN f.event_date + 1 AND f.event_date + 90), 0.0)::DOUBLE AS revenue_90d
FROM features f
WHERE f.event_date + 90 <= DATE '2024-06-30'
), training AS (
SELECT f.account_id, f.event_date, f.api_calls, f.errors, f.error_rate, f.latency_ms_p50_avg, f.amount_succeeded,
       f.payment_failures, f.tickets, f.severity_points, r.api_calls_7d, r.api_calls_30d, r.payment_failures_30d,
       r.tickets_30d, r.severity_points_30d, v.revenue_90d, c.churn_30d
FROM features f JOIN rolling r USING (account_id, event_date) JOIN churn c USING (account_id, event_date)
     JOIN revenue v USING (account_id, event_date)
)
SELECT churn_30d, COUNT(*) AS rows, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM training GROUP BY churn_30d
