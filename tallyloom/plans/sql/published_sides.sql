-- Both sides when the environments were built. One more day of lag judges like an as_of one day earlier.
-- uses: published_ledger, stage_settlements
WITH judged(as_of) AS (VALUES (DATE '2026-03-28'), (DATE '2026-03-27'))
SELECT as_of, false AS is_line, transaction_id, account_id, status, amount, currency, CAST(created_at AS DATE) AS dated
FROM judged, published_ledger
WHERE NOT is_deleted
UNION ALL
SELECT as_of, true, transaction_id, NULL, NULL, amount, currency, batch_date
FROM judged, stage_settlements
WHERE loaded_at <= TIMESTAMPTZ '2026-03-28 06:00:00+00'
