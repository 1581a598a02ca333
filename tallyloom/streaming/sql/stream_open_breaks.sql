-- uses: reconcile_ledger
SELECT * FROM reconcile_ledger WHERE is_break
