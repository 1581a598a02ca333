-- uses: reconcile_ledger
SELECT
    grouping(business_date) = 1 AS all_dates,
    grouping(r.currency) = 1 AS all_currencies,
    grouping(merchant_category) = 1 AS all_categories,
    business_date, r.currency, merchant_category,
    count(*) AS transactions,
    count(*) FILTER (is_break) AS breaks,
    count(DISTINCT r.account_id) FILTER (is_break) AS accounts_affected,
    CAST(coalesce(sum(amount_at_risk), 0) AS DECIMAL(22, 2)) AS amount_at_risk
FROM reconcile_ledger r
LEFT JOIN current_transactions t ON t.transaction_id = if(break_type = 'ORPHAN_SETTLEMENT', NULL, r.transaction_id)
GROUP BY CUBE (business_date, r.currency, merchant_category)
HAVING count(*) > 0
