SELECT transaction_id, amount, nullif(currency, '') AS currency,
       CAST(timezone('UTC', created_at) AS DATE) AS batch_date, 1 AS copy_no
FROM source_transactions
WHERE status IN ('succeeded', 'refunded')
