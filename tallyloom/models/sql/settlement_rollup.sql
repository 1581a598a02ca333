-- uses: stage_settlements
SELECT DISTINCT
    transaction_id,
    count(*) OVER same_id AS settlement_count,
    CAST(sum(amount) OVER same_id AS DECIMAL(22, 2)) AS settled_amount,
    min(batch_date) OVER same_id AS batch_date,
    min(currency) OVER same_id AS settled_currency,
    CAST(sum(fee) OVER same_id AS DECIMAL(22, 2)) AS fee,
    min(settled_at) OVER same_id AS first_settled_at
FROM stage_settlements
WINDOW same_id AS (PARTITION BY transaction_id)
