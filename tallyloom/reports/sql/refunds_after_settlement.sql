-- uses: live_refunds, stage_settlements
SELECT transaction_id, account_id, amount, currency, first_settled_at, refunded_at,
       (epoch_us(refunded_at) - epoch_us(first_settled_at)) // 3600000000 AS hours_after
FROM live_refunds
JOIN (SELECT transaction_id, min(settled_at) AS first_settled_at FROM stage_settlements GROUP BY ALL)
    USING (transaction_id)
WHERE refunded_at > first_settled_at
