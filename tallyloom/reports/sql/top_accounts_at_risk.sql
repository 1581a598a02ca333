-- uses: reconcile_ledger, current_accounts
SELECT
    currency,
    CAST(row_number() OVER (PARTITION BY currency ORDER BY amount_at_risk DESC, account_id) AS INTEGER) AS risk_rank,
    account_id, customer_name, tier, breaks, amount_at_risk
FROM (
    SELECT currency, account_id, count(*) AS breaks,
           CAST(coalesce(sum(amount_at_risk), 0) AS DECIMAL(22, 2)) AS amount_at_risk
    FROM reconcile_ledger
    WHERE is_break AND currency IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN current_accounts USING (account_id)
QUALIFY risk_rank <= 20
