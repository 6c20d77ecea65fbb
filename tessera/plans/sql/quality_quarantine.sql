-- Header rows failing the status list or the member reference, one row per failed check.
SELECT *, 'accepted_values:claim_status' AS "check", '2024-07-01' AS run_id FROM claim_headers
WHERE claim_status IS NULL OR claim_status NOT IN ('PAID', 'DENIED', 'PENDING', 'ADJUSTED')
UNION ALL
SELECT *, 'foreign_key:member_id', '2024-07-01' FROM claim_headers c
WHERE member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_natural_key = c.member_id)
