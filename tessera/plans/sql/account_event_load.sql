-- Valid envelope rows: every required field present and the payload one JSON object.
SELECT event_time, account_id, user_id, event_type, payload
FROM account_events
WHERE event_time IS NOT NULL AND account_id IS NOT NULL AND event_type IS NOT NULL AND payload IS NOT NULL
  AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
