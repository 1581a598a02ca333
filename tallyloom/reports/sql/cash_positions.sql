-- uses: reconcile_ledger
SELECT
    *,
    CAST(if(ledger_status = 'failed' OR ledger_amount IS NULL, 0, ledger_amount) AS DECIMAL(12, 2)) AS charged,
    CAST(coalesce(settled_amount, 0) AS DECIMAL(12, 2)) AS settled
FROM reconcile_ledger
