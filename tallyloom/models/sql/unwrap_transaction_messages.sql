-- uses: opened_messages
SELECT DISTINCT
    partition_no,
    log_offset,
    image ->> 'transaction_id' AS transaction_id,
    try_cast(image ->> 'account_id' AS BIGINT) AS account_id,
    try_cast(image ->> 'amount' AS DECIMAL(12, 2)) AS amount,
    upper(image ->> 'currency') AS currency,
    image ->> 'status' AS status,
    image ->> 'merchant_category' AS merchant_category,
    timezone('UTC', try_cast(regexp_replace(image ->> 'created_at', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ))
        AS created_at,
    timezone('UTC', try_cast(regexp_replace(image ->> 'updated_at', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ))
        AS updated_at,
    envelope ->> 'op' AS cdc_op,
    try_cast(envelope ->> '$.source.lsn' AS BIGINT) AS cdc_lsn,
    epoch_ms(try_cast(envelope ->> '$.source.ts_ms' AS BIGINT)) AS cdc_source_ts,
    (envelope ->> 'op') IS NOT DISTINCT FROM 'd' AS is_deleted,
    try_cast(envelope ->> '$.before.amount' AS DECIMAL(12, 2)) AS before_amount,
    envelope ->> '$.before.status' AS before_status
FROM opened_messages
WHERE topic = 'payments.public.transactions'
