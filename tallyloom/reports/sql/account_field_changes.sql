-- uses: account_history
SELECT
    account_id, cdc_lsn, field_name, lag(new_value) OVER in_log_order AS old_value, new_value, valid_from AS changed_at
FROM account_history
UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (customer_name, email, country, tier, status))
WINDOW in_log_order AS (PARTITION BY account_id, field_name ORDER BY cdc_lsn)
QUALIFY row_number() OVER in_log_order > 1 AND old_value IS DISTINCT FROM new_value
