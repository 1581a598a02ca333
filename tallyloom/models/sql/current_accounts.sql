-- uses: stage_accounts
SELECT * EXCLUDE (cdc_op, cdc_source_ts, is_deleted, file_name, file_row_number, loaded_at)
FROM (
    SELECT DISTINCT ON (account_id) *
    FROM stage_accounts
    WHERE account_id IS NOT NULL AND cdc_lsn IS NOT NULL
    ORDER BY cdc_lsn DESC, file_name DESC, file_row_number DESC, loaded_at DESC
)
WHERE NOT is_deleted
