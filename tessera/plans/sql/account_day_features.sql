-- Per account and UTC day: usage, error, latency, billing and support features from typed payload fields.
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
                  FILTER (WHERE event_type = 'support_ticket'), 0)::BIGINT AS severity_points
  FROM typed
  GROUP BY account_id, event_date
)
SELECT account_id, event_date, api_calls, errors,
       CASE WHEN api_calls = 0 THEN 0.0 ELSE errors / api_calls END AS error_rate,
       latency_ms_p50_avg, amount_succeeded, payment_failures, tickets, severity_points
FROM days
