-- uses: reconcile_ledger
SELECT transaction_id, issue, ledger_status, ledger_currency, settled_currency, ledger_amount, settled_amount
FROM (
    SELECT
        transaction_id, ledger_status, ledger_amount, settled_amount,
        t.currency AS ledger_currency,
        s.currency AS settled_currency,
        t.currency != s.currency AS currency_differs,
        (t.currency || s.currency) IS NULL AS currency_unknown,
        (ledger_amount + settled_amount) IS NULL AS amount_unknown,
        ledger_status NOT IN ('succeeded', 'refunded') AS status_unknown
    FROM reconcile_ledger
    JOIN current_transactions t USING (transaction_id)
    JOIN stage_settlements s USING (transaction_id)
    WHERE break_type = 'MATCHED'
) UNPIVOT (applies FOR issue IN (currency_differs, currency_unknown, amount_unknown, status_unknown))
WHERE applies
