-- uses: reconcile_ledger, transactions_with_account_version
SELECT
    tier, country, count(*) AS transactions, count(*) FILTER (is_break) AS breaks, breaks / transactions AS break_rate,
    CAST(coalesce(sum(amount_at_risk), 0) AS DECIMAL(22, 2)) AS amount_at_risk
FROM reconcile_ledger JOIN transactions_with_account_version USING (transaction_id)
WHERE break_type NOT IN ('ORPHAN_SETTLEMENT', 'AWAITING_SETTLEMENT')
GROUP BY tier, country
