-- Every transaction that a drill settles or should have, with its final amount and the break injected.
WITH resolved AS (
    SELECT transaction_id, amount, nullif(currency, '') AS currency, status = 'failed' AS failed,
           CAST(timezone('UTC', created_at) AS DATE) AS batch_date
    FROM source_transactions
    WHERE status IN ('succeeded', 'refunded', 'failed')
),
invented AS (
    SELECT concat('orphan-', batch_date, '-', unnest(generate_series(1, orphans))) AS transaction_id, 'USD' AS currency,
           batch_date
    FROM (
        SELECT batch_date, (count(*) * 3 + 499 + count(*) * 3 // 1000 % 2) // 1000 AS orphans
        FROM resolved
        WHERE NOT failed
        GROUP BY batch_date
    )
),
drawn AS (
    SELECT *, [
        CAST('0x' || md5(concat('42|', salt, '|', transaction_id))[:8] AS BIGINT) / 4294967296
        FOR salt IN ['break', 'drift', 'sign', 'amount']
    ] AS u
    FROM (FROM resolved UNION ALL BY NAME FROM invented)
)
SELECT
    transaction_id, currency, batch_date,
    CASE
        WHEN failed IS NULL THEN 'ORPHAN_SETTLEMENT'
        WHEN failed THEN 'STATUS_MISMATCH'
        WHEN u[1] < 0.01 THEN 'MISSING_SETTLEMENT'
        WHEN u[1] < 0.02 THEN 'AMOUNT_MISMATCH'
        WHEN u[1] < 0.025 THEN 'DUPLICATE_SETTLEMENT'
    END AS expected_break,
    CAST(1 + floor(500 * u[2]) AS BIGINT) * 0.01 AS drift,
    CAST(CASE
        WHEN failed IS NULL THEN CAST(500 + floor(49501 * u[4]) AS BIGINT) * 0.01
        WHEN expected_break IS DISTINCT FROM 'AMOUNT_MISMATCH' THEN amount
        WHEN u[3] < 0.5 AND amount > 0.01 THEN greatest(amount - drift, 0.01)
        ELSE amount + drift
    END AS DECIMAL(12, 2)) AS final_amount
FROM drawn
WHERE failed IS NOT TRUE OR u[1] < 0.02
