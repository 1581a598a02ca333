-- Settlement lines for "payments", a name that the caller binds. Amounts are positive.
SELECT
    md5(concat(copy_no, '|', transaction_id)) AS settlement_id, transaction_id, amount, currency,
    CAST((millicents + 499 + millicents // 1000 % 2) // 1000 * 0.01 AS DECIMAL(12, 2)) AS fee,
    timezone('UTC', batch_date + INTERVAL 26 HOUR) AS settled_at, batch_date, copy_no
FROM (SELECT *, CAST(amount * 100 AS BIGINT) * 29 + 30000 AS millicents FROM payments)
