-- uses: current_accounts, current_transactions
WITH cells AS (
    SELECT 'accounts' AS source_table, account_id AS row_key, cdc_lsn, column_name, cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM current_accounts)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (customer_name, email, country, tier, status, created_at, updated_at)
    )
    UNION ALL
    SELECT 'transactions', transaction_id, cdc_lsn, column_name, cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM current_transactions WHERE NOT is_deleted)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (account_id, amount, currency, status, merchant_category, created_at, updated_at)
    )
)
SELECT
    source_table, row_key, column_name,
    CASE
        WHEN cell IS NULL THEN 'required'
        WHEN column_name = 'amount' AND try_cast(cell AS DECIMAL(12, 2)) <= 0 THEN 'positive'
        WHEN column_name = 'tier' AND cell NOT IN ('standard', 'plus', 'business') THEN 'allowed'
        WHEN column_name = 'status' AND source_table = 'accounts'
            AND cell NOT IN ('active', 'frozen', 'closed') THEN 'allowed'
        WHEN column_name = 'status' AND source_table = 'transactions'
            AND cell NOT IN ('pending', 'succeeded', 'failed', 'refunded') THEN 'allowed'
    END AS rule,
    CAST(cdc_lsn AS BIGINT) AS cdc_lsn
FROM cells
WHERE rule IS NOT NULL
