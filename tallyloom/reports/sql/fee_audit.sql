-- The fee is worked out in thousandths of a cent, and a half goes to the even cent.
SELECT
    settlement_id, transaction_id, batch_date, upper(currency) AS currency, amount, fee,
    CAST((cents + CAST(rest > 500 OR (rest = 500 AND cents % 2 != 0) AS INTEGER)) * 0.01 AS DECIMAL(12, 2))
        AS expected_fee,
    CAST(fee - expected_fee AS DECIMAL(12, 2)) AS overcharge
FROM (
    SELECT *, CAST(amount * 100 AS BIGINT) * 29 + 30000 AS exact, (exact % 1000 + 1000) % 1000 AS rest,
           (exact - rest) // 1000 AS cents
    FROM settlements
)
WHERE amount IS NOT NULL AND fee IS DISTINCT FROM expected_fee
