-- uses: opened_messages
SELECT
    topic,
    CAST(timezone('UTC', record_ts) AS DATE) AS dt,
    CAST(hour(timezone('UTC', record_ts)) AS INTEGER) AS hr,
    coalesce(image ->> 'transaction_id', image ->> 'account_id') AS row_key,
    envelope ->> 'op' AS cdc_op,
    envelope ->> '$.source.table' AS cdc_table,
    try_cast(envelope ->> '$.source.lsn' AS BIGINT) AS cdc_lsn,
    try_cast(envelope ->> '$.source.ts_ms' AS BIGINT) AS source_ts_ms,
    cdc_op IS NOT DISTINCT FROM 'd' AS is_deleted,
    CAST(len(json_keys(image)) + 5 AS INTEGER) AS field_count
FROM opened_messages
WHERE starts_with(topic, 'payments.public.')
