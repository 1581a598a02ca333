-- uses: current_transactions, reconcile_ledger
SELECT
    CAST(coalesce(sum(amount) FILTER (side = 'ledger'), 0) AS DECIMAL(22, 2)) AS ledger_total,
    CAST(coalesce(sum(amount) FILTER (side = 'reconciliation'), 0) AS DECIMAL(22, 2)) AS recon_total,
    CAST(ledger_total - recon_total AS DECIMAL(22, 2)) AS difference,
    difference = 0 AS passed
FROM (
    SELECT 'ledger' AS side, status, amount FROM current_transactions WHERE NOT is_deleted
    UNION ALL
    SELECT 'reconciliation', ledger_status, ledger_amount FROM reconcile_ledger
)
WHERE status IN ('succeeded', 'refunded')
