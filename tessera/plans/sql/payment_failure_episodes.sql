-- Failed charges up to the next succeeded charge or cancellation, per account.
WITH valid AS (
  SELECT DISTINCT * FROM account_events
  WHERE event_time IS NOT NULL AND account_id IS NOT NULL AND event_type IN ('billing_charge', 'cancel_request')
    AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
steps AS (
  SELECT account_id, event_time,
         CASE WHEN event_type = 'cancel_request' THEN 3 WHEN json_type(payload, '$.status') <> 'VARCHAR' THEN NULL
              WHEN json_extract_string(payload, '$.status') = 'failed' THEN 1
              WHEN json_extract_string(payload, '$.status') = 'succeeded' THEN 2 END AS kind,
         CASE WHEN json_type(payload, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(payload, '$.amount') AS DOUBLE) END AS amount
  FROM valid),
failed AS (
  SELECT f.account_id, f.event_time, f.amount,
         (SELECT min((c.event_time, c.kind)) FROM steps c WHERE c.account_id = f.account_id AND c.kind > 1
          AND c.event_time >= f.event_time) AS closing
  FROM steps f WHERE f.kind = 1)
SELECT account_id, min(event_time) AS started_at, closing[1] AS ended_at,
       CASE closing[2] WHEN 2 THEN 'recovered' WHEN 3 THEN 'cancelled' ELSE 'open' END AS outcome,
       count(*) AS failures, coalesce(sum(amount), 0) AS amount_failed
FROM failed GROUP BY account_id, closing
