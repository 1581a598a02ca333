-- The transactions that stand refunded, with the time of their first refunded version.
-- uses: current_transactions, transaction_history
SELECT t.transaction_id, t.account_id, t.amount, t.currency, first(v.valid_from ORDER BY v.cdc_lsn) AS refunded_at
FROM current_transactions t JOIN transaction_history v ON v.transaction_id = t.transaction_id AND v.status = t.status
WHERE t.status = 'refunded' AND NOT t.is_deleted
GROUP BY ALL
