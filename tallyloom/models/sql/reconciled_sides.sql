-- The judged rows that can be reported.
-- uses: judged_sides
SELECT * REPLACE (
    CAST(settled_amount AS DECIMAL(12, 2)) AS settled_amount,
    CAST(amount_at_risk AS DECIMAL(12, 2)) AS amount_at_risk
)
FROM judged_sides
WHERE transaction_id IS NOT NULL AND business_date IS NOT NULL
