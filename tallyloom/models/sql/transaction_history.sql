-- uses: stage_transactions
SELECT
    transaction_id, cdc_lsn, row_number() OVER in_log_order AS version_no,
    account_id, amount, currency, status, is_deleted,
    cdc_source_ts AS valid_from,
    lead(cdc_source_ts) OVER in_log_order AS valid_to,
    lead(cdc_lsn) OVER in_log_order IS NULL AS is_latest,
    deliveries
FROM (
    SELECT DISTINCT ON (transaction_id, cdc_lsn) *, count(*) OVER (PARTITION BY transaction_id, cdc_lsn) AS deliveries
    FROM stage_transactions
    WHERE transaction_id IS NOT NULL AND cdc_lsn IS NOT NULL
    ORDER BY file_name DESC, file_row_number DESC, loaded_at DESC
)
WINDOW in_log_order AS (PARTITION BY transaction_id ORDER BY cdc_lsn)
