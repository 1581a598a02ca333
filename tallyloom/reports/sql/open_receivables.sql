-- uses: reconcile_ledger
SELECT
    balance_date, currency, count(*) AS open_transactions,
    CAST(coalesce(sum(ledger_amount), 0) AS DECIMAL(22, 2)) AS open_amount,
    CAST(coalesce(sum(ledger_amount) FILTER (transaction_date < balance_date), 0) AS DECIMAL(22, 2)) AS overdue_amount
FROM (SELECT DATE '2026-03-01' + CAST(range AS INTEGER) AS balance_date FROM range(29))
JOIN reconcile_ledger ON balance_date BETWEEN transaction_date AND coalesce(batch_date, 'infinity')
WHERE ledger_status IN ('succeeded', 'refunded')
GROUP BY ALL
