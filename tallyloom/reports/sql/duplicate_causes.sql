-- uses: reconcile_ledger
SELECT
    transaction_id, ledger_amount, settlement_count,
    count(*) AS distinct_lines,
    CAST(sum(amount) AS DECIMAL(22, 2)) AS distinct_amount,
    CASE
        WHEN distinct_lines = 1 THEN 'reloaded'
        WHEN distinct_amount = ledger_amount THEN 'part_payments'
        WHEN count(*) FILTER (amount = ledger_amount) >= 2 THEN 'paid_again'
        ELSE 'other'
    END AS cause,
    CAST(distinct_amount - ledger_amount AS DECIMAL(22, 2)) AS overpaid
FROM reconcile_ledger
JOIN (SELECT DISTINCT * EXCLUDE (file_name, loaded_at) FROM stage_settlements) USING (transaction_id)
WHERE break_type = 'DUPLICATE_SETTLEMENT'
GROUP BY transaction_id, ledger_amount, settlement_count
