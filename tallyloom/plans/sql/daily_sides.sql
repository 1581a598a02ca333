-- The ledger rows and settlement lines that each daily run of the week saw.
-- uses: stage_transactions, stage_settlements
WITH runs AS (
    SELECT DATE '2026-03-23' + CAST(range AS INTEGER) AS as_of, timezone('UTC', as_of + INTERVAL 6 HOUR) AS run_time
    FROM range(7)
)
SELECT as_of, false AS is_line, transaction_id, account_id, status, amount, currency, CAST(created_at AS DATE) AS dated
FROM (
    SELECT DISTINCT ON (as_of, transaction_id) *
    FROM runs JOIN stage_transactions ON loaded_at <= run_time
    WHERE transaction_id IS NOT NULL AND cdc_lsn IS NOT NULL
    ORDER BY cdc_lsn DESC, file_name DESC, file_row_number DESC, loaded_at DESC
)
WHERE NOT is_deleted
UNION ALL
SELECT as_of, true, transaction_id, NULL, NULL, amount, currency, batch_date
FROM runs JOIN stage_settlements ON loaded_at <= run_time
