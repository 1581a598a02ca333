-- uses: current_transactions, account_history
SELECT transaction_id, account_id, amount, status, transaction_date, is_deleted
FROM current_transactions ANTI JOIN account_history USING (account_id)
WHERE account_id IS NOT NULL
