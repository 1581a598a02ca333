-- uses: account_change_log
SELECT
    md5(concat(account_id, '|', cdc_lsn)) AS account_version_key,
    account_id, customer_name, email, country, tier, status, created_at,
    cdc_source_ts AS valid_from,
    lead(cdc_source_ts) OVER in_log_order AS valid_to,
    lead(cdc_source_ts) OVER in_log_order IS NULL AS is_current,
    cdc_lsn
FROM account_change_log
WINDOW in_log_order AS (PARTITION BY account_id ORDER BY cdc_lsn)
QUALIFY NOT is_deleted
