-- First missing request field per transaction.
SELECT arrival_seq,
       transaction_id IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL AND "timestamp" IS NOT NULL
         AND latitude IS NOT NULL AND longitude IS NOT NULL AS valid,
       CASE WHEN transaction_id IS NULL THEN 'missing:transaction_id' WHEN amount IS NULL THEN 'missing:amount'
            WHEN category IS NULL THEN 'missing:category' WHEN "timestamp" IS NULL THEN 'missing:hour'
            WHEN latitude IS NULL THEN 'missing:latitude' WHEN longitude IS NULL THEN 'missing:longitude' END AS reject_reason
FROM card_transactions
