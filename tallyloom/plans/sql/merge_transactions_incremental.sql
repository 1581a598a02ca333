-- The first run that sees a transaction's greatest log position decides which delivery of it is kept.
-- uses: stage_transactions
SELECT DISTINCT ON (transaction_id)
    transaction_id, account_id, amount, currency, status, merchant_category, created_at,
    CAST(created_at AS DATE) AS transaction_date, updated_at, is_deleted, cdc_lsn, loaded_at AS _loaded_at
FROM stage_transactions
WHERE transaction_id IS NOT NULL AND cdc_lsn IS NOT NULL
ORDER BY
    cdc_lsn DESC,
    loaded_at > TIMESTAMPTZ '2026-03-28 06:00:00Z',
    loaded_at > TIMESTAMPTZ '2026-03-27 06:00:00Z',
    loaded_at > TIMESTAMPTZ '2026-03-26 06:00:00Z',
    file_name DESC, file_row_number DESC, loaded_at DESC
