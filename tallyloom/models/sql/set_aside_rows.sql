-- uses: final_sides as sides, judged_sides
SELECT
    * EXCLUDE (as_of) REPLACE (
        CAST(settled_amount AS DECIMAL(22, 2)) AS settled_amount,
        CAST(amount_at_risk AS DECIMAL(22, 2)) AS amount_at_risk
    ),
    if(transaction_id IS NULL, 'no_transaction_id', 'no_business_date') AS reason
FROM judged_sides
WHERE transaction_id IS NULL OR business_date IS NULL
