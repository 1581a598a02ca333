-- The ledger and the settlement lines once all waiting files and messages are in. Of equal log positions,
-- the one that was merged first stays.
-- uses: current_transactions, stage_settlements, rejected_files, unwrap_transaction_messages
WITH candidates AS (
    SELECT 1 AS merge_no, * FROM current_transactions
    UNION ALL BY NAME
    SELECT
        2 AS merge_no, file_name, line_no,
        doc ->> 'transaction_id' AS transaction_id,
        try_cast(doc ->> 'amount' AS DECIMAL(12, 2)) AS amount,
        doc ->> 'status' AS status,
        timezone('UTC', try_cast(regexp_replace(doc ->> 'created_at', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ))
            AS created_at,
        try_cast(doc ->> '__lsn' AS BIGINT) AS cdc_lsn,
        lower(doc ->> '__deleted') IS NOT DISTINCT FROM 'true' AS is_deleted
    FROM (SELECT *, if(reason IS NULL, record, NULL) AS doc FROM change_file_lines)
    ANTI JOIN rejected_files USING (file_name)
    WHERE contains(file_name, 'payments.public.transactions/')
    UNION ALL BY NAME
    SELECT 3 AS merge_no, * FROM unwrap_transaction_messages
)
SELECT DATE '2026-04-02' AS as_of, false AS is_line, transaction_id, account_id, status, amount, currency,
       CAST(created_at AS DATE) AS dated
FROM (
    SELECT DISTINCT ON (transaction_id) *
    FROM candidates
    WHERE transaction_id IS NOT NULL AND cdc_lsn IS NOT NULL
    ORDER BY cdc_lsn DESC, merge_no, file_name DESC, line_no DESC
)
WHERE NOT is_deleted
UNION ALL
SELECT DATE '2026-04-02', true, transaction_id, NULL, NULL, amount, upper(currency), batch_date
FROM (FROM settlements UNION ALL BY NAME FROM settlement_file_lines ANTI JOIN rejected_files USING (file_name))
