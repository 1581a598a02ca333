-- uses: drill_payments
SELECT unnest([DATE '2026-03-21', DATE '2026-03-22']) AS as_of, *
FROM (
    SELECT false AS is_line, transaction_id, account_id, status, amount, currency,
           CAST(timezone('UTC', created_at) AS DATE) AS dated
    FROM source_transactions
    UNION ALL
    SELECT true, transaction_id, NULL, NULL, amount, currency, batch_date FROM drill_payments
)
