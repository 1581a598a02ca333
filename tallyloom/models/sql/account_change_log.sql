-- uses: stage_accounts
SELECT DISTINCT ON (account_id, cdc_lsn)
    account_id, cdc_lsn, * EXCLUDE (account_id, cdc_lsn), count(*) OVER (PARTITION BY account_id, cdc_lsn) AS deliveries
FROM stage_accounts
WHERE account_id IS NOT NULL AND cdc_lsn IS NOT NULL
ORDER BY file_name DESC, file_row_number DESC, loaded_at DESC
