-- uses: staged_deliveries
WITH replica AS (
    FROM (
        SELECT DISTINCT ON (source_table, row_key) *
        FROM staged_deliveries
        WHERE row_key IS NOT NULL AND cdc_lsn <= 10000000000000
        ORDER BY cdc_lsn DESC, file_name DESC, file_row_number DESC, loaded_at DESC
    )
    WHERE NOT is_deleted
),
extracted AS (
    SELECT 'accounts' AS source_table, CAST(account_id AS VARCHAR) AS row_key, * FROM source_accounts
    UNION ALL BY NAME
    SELECT 'transactions' AS source_table, transaction_id AS row_key, * FROM source_transactions
)
SELECT
    source_table,
    row_key,
    CASE WHEN r.cdc_lsn IS NULL THEN 'missing_in_replica'
         WHEN s.account_id IS NULL THEN 'extra_in_replica'
         ELSE 'different' END AS finding,
    CASE WHEN finding = 'different' THEN concat_ws(',',
        CASE WHEN s.account_id IS DISTINCT FROM r.account_id THEN 'account_id' END,
        CASE WHEN s.amount IS DISTINCT FROM r.amount THEN 'amount' END,
        CASE WHEN s.country IS DISTINCT FROM r.country THEN 'country' END,
        CASE WHEN timezone('UTC', s.created_at) IS DISTINCT FROM r.created_at THEN 'created_at' END,
        CASE WHEN upper(s.currency) IS DISTINCT FROM r.currency THEN 'currency' END,
        CASE WHEN s.customer_name IS DISTINCT FROM r.customer_name THEN 'customer_name' END,
        CASE WHEN s.email IS DISTINCT FROM r.email THEN 'email' END,
        CASE WHEN s.merchant_category IS DISTINCT FROM r.merchant_category THEN 'merchant_category' END,
        CASE WHEN s.status IS DISTINCT FROM r.status THEN 'status' END,
        CASE WHEN s.tier IS DISTINCT FROM r.tier THEN 'tier' END,
        CASE WHEN timezone('UTC', s.updated_at) IS DISTINCT FROM r.updated_at THEN 'updated_at' END
    ) END AS differing_columns,
    r.cdc_lsn AS replica_lsn
FROM extracted s FULL JOIN replica r USING (source_table, row_key)
WHERE differing_columns IS DISTINCT FROM ''
