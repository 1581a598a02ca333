-- uses: unwrap_transaction_messages
SELECT
    transaction_id, cdc_lsn, lag(cdc_lsn) OVER in_log_order AS previous_lsn,
    lag(amount) OVER in_log_order AS previous_amount, before_amount,
    lag(status) OVER in_log_order AS previous_status, before_status
FROM (
    SELECT DISTINCT ON (transaction_id, cdc_lsn) *
    FROM unwrap_transaction_messages
    WHERE transaction_id IS NOT NULL AND cdc_lsn IS NOT NULL
    ORDER BY partition_no DESC, log_offset DESC
)
WINDOW in_log_order AS (PARTITION BY transaction_id ORDER BY cdc_lsn)
QUALIFY cdc_op IN ('u', 'd') AND previous_lsn IS NOT NULL
    AND (before_amount IS DISTINCT FROM previous_amount OR before_status IS DISTINCT FROM previous_status)
