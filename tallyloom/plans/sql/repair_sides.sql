-- Both sides before and after the repair. The date of an id that has lines decides nothing, so it tells the two apart.
-- uses: current_transactions, loaded_lines
WITH states(as_of, is_repaired) AS (VALUES (DATE '2026-03-29', false), (DATE '2026-03-30', true))
SELECT as_of, false AS is_line, transaction_id, account_id, status, amount, currency, transaction_date AS dated
FROM states, current_transactions
WHERE NOT is_deleted
UNION ALL
SELECT as_of, true, transaction_id, NULL, NULL, amount, upper(currency), batch_date
FROM states JOIN loaded_lines ON is_kept OR NOT is_repaired
