-- uses: typed_events
SELECT
    account_id, customer_name, email, country, tier, status, created_at, updated_at,
    cdc_op, cdc_lsn, cdc_source_ts, is_deleted, file_name, file_row_number, loaded_at
FROM typed_events
WHERE contains(file_name, 'payments.public.accounts/')
