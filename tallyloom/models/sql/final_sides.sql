-- The ledger rows and settlement lines of the latest run, in the layout that judged_sides reads.
-- uses: current_transactions, stage_settlements
SELECT DATE '2026-03-29' AS as_of, false AS is_line, transaction_id, account_id, status, amount, currency,
       transaction_date AS dated
FROM current_transactions
WHERE NOT is_deleted
UNION ALL
SELECT DATE '2026-03-29', true, transaction_id, NULL, NULL, amount, currency, batch_date
FROM stage_settlements
