-- The current transactions when the environments were built.
-- uses: stage_transactions
SELECT DISTINCT ON (transaction_id) *
FROM stage_transactions
WHERE transaction_id IS NOT NULL AND cdc_lsn IS NOT NULL AND loaded_at <= TIMESTAMPTZ '2026-03-28 06:00:00+00'
ORDER BY cdc_lsn DESC, file_name DESC, file_row_number DESC, loaded_at DESC
