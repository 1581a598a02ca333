-- uses: current_transactions
SELECT transaction_date, currency, status, count(*) AS transactions,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS total_amount
FROM current_transactions
WHERE NOT is_deleted
GROUP BY ALL
