-- uses: typed_events
SELECT DISTINCT ON (transaction_id)
    transaction_id, account_id, amount, currency, status, merchant_category, created_at,
    CAST(created_at AS DATE) AS transaction_date, updated_at, is_deleted, cdc_lsn, loaded_at AS _loaded_at,
    if(in_second_run, channel, NULL) AS channel
FROM (SELECT *, loaded_at > TIMESTAMPTZ '2026-03-20 06:00:00Z' AS in_second_run FROM typed_events)
WHERE contains(file_name, 'payments.public.transactions/') AND transaction_id IS NOT NULL AND cdc_lsn IS NOT NULL
ORDER BY cdc_lsn DESC, in_second_run, file_name DESC, file_row_number DESC, loaded_at DESC
