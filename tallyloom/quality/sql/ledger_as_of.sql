-- uses: stage_transactions
SELECT transaction_id, account_id, amount, currency, status, cdc_lsn, known_lsn,
       known_lsn IS NOT DISTINCT FROM cdc_lsn AS was_known
FROM (
    SELECT DISTINCT ON (transaction_id)
        *,
        max(cdc_lsn) FILTER (loaded_at <= TIMESTAMPTZ '2026-03-11 06:00:00Z')
            OVER (PARTITION BY transaction_id) AS known_lsn
    FROM stage_transactions
    WHERE transaction_id IS NOT NULL AND cdc_lsn IS NOT NULL AND cdc_source_ts <= TIMESTAMP '2026-03-11 06:00:00'
    ORDER BY cdc_lsn DESC, file_name DESC, file_row_number DESC, loaded_at DESC
)
WHERE NOT is_deleted
