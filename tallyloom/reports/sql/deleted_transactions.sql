-- uses: transaction_history
SELECT
    t.transaction_id, account_id, t.amount, t.currency, status, valid_from AS deleted_at,
    version_no - 1 AS earlier_versions,
    count(s.transaction_id) AS settlement_count,
    CAST(sum(s.amount) AS DECIMAL(12, 2)) AS settled_amount
FROM transaction_history t LEFT JOIN settlements s ON s.transaction_id = t.transaction_id
WHERE is_latest AND is_deleted
GROUP BY ALL
