-- uses: current_transactions
SELECT DISTINCT ON (transaction_id) *
FROM (
    SELECT * EXCLUDE (_loaded_at), 'log' AS origin FROM current_transactions WHERE cdc_lsn > 10000000000000
    UNION ALL
    SELECT
        transaction_id, account_id, amount, upper(currency), status, merchant_category, timezone('UTC', created_at),
        CAST(timezone('UTC', created_at) AS DATE), timezone('UTC', updated_at), false, 10000000000000, 'snapshot'
    FROM source_transactions
)
ORDER BY cdc_lsn DESC
