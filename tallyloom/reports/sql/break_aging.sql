-- uses: reconcile_ledger
SELECT
    break_type, currency,
    CASE WHEN age >= 15 THEN '15+' WHEN age >= 8 THEN '8-14' WHEN age >= 2 THEN '2-7' ELSE '0-1' END AS age_band,
    count(*) AS breaks,
    CAST(coalesce(sum(amount_at_risk), 0) AS DECIMAL(22, 2)) AS amount_at_risk,
    min(business_date) AS oldest_business_date
FROM (SELECT *, DATE '2026-03-29' - business_date AS age FROM reconcile_ledger WHERE is_break)
GROUP BY ALL
