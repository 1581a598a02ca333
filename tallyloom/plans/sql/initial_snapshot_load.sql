SELECT
    source_table, coalesce(transaction_id, CAST(account_id AS VARCHAR)) AS row_key, account_id,
    customer_name, email, country, tier, amount, currency, merchant_category, status,
    timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at,
    'r' AS cdc_op, 10000000000000 AS cdc_lsn, TIMESTAMP '2026-03-22' AS cdc_source_ts, false AS is_deleted
FROM (
    SELECT 'accounts' AS source_table, * FROM source_accounts
    UNION ALL BY NAME
    SELECT 'transactions' AS source_table, * FROM source_transactions
)
