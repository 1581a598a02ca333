-- Every raw change row with all the known fields of either table, typed.
SELECT
    doc ->> 'transaction_id' AS transaction_id,
    try_cast(doc ->> 'account_id' AS BIGINT) AS account_id,
    try_cast(doc ->> 'amount' AS DECIMAL(12, 2)) AS amount,
    upper(doc ->> 'currency') AS currency,
    doc ->> 'status' AS status,
    doc ->> 'merchant_category' AS merchant_category,
    doc ->> 'channel' AS channel,
    doc ->> 'customer_name' AS customer_name,
    doc ->> 'email' AS email,
    doc ->> 'country' AS country,
    doc ->> 'tier' AS tier,
    timezone('UTC', try_cast(regexp_replace(doc ->> 'created_at', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)) AS created_at,
    timezone('UTC', try_cast(regexp_replace(doc ->> 'updated_at', '(T[0-9:.]+)$', '\1Z') AS TIMESTAMPTZ)) AS updated_at,
    doc ->> '__op' AS cdc_op,
    try_cast(doc ->> '__lsn' AS BIGINT) AS cdc_lsn,
    epoch_ms(try_cast(doc ->> '__source_ts_ms' AS BIGINT)) AS cdc_source_ts,
    lower(doc ->> '__deleted') IS NOT DISTINCT FROM 'true' AS is_deleted,
    file_name,
    file_row_number,
    loaded_at
FROM (SELECT *, CASE WHEN json_valid(record) THEN record END AS doc FROM cdc_events)
