-- Live claims of one member at different providers whose service periods share a day.
WITH h AS (
  SELECT DISTINCT member_id, claim_number, provider_id, service_start_date AS s, service_end_date AS e
  FROM claim_headers WHERE NOT coalesce(is_deleted, false) AND service_end_date >= service_start_date)
SELECT DISTINCT a.member_id, a.claim_number AS claim_a, a.provider_id AS provider_a, b.claim_number AS claim_b,
       b.provider_id AS provider_b, greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end,
       date_diff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS overlap_days
FROM h a JOIN h b ON a.member_id = b.member_id AND a.claim_number < b.claim_number AND a.provider_id <> b.provider_id
  AND a.s <= b.e AND b.s <= a.e
