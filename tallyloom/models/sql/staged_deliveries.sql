-- The deliveries of both tables under one key.
-- uses: stage_transactions, stage_accounts
SELECT 'transactions' AS source_table, transaction_id AS row_key, * FROM stage_transactions
UNION ALL BY NAME
SELECT 'accounts' AS source_table, CAST(account_id AS VARCHAR) AS row_key, * FROM stage_accounts
