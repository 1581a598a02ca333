-- uses: staged_deliveries
FROM (
    SELECT DISTINCT ON (source_table, row_key, cdc_lsn)
        source_table, row_key, cdc_lsn, is_deleted, file_name, file_row_number, loaded_at
    FROM staged_deliveries
    WHERE row_key IS NOT NULL AND cdc_lsn IS NOT NULL
    ORDER BY file_name DESC, file_row_number DESC, loaded_at DESC
)
QUALIFY coalesce(lead(cdc_lsn) OVER (PARTITION BY source_table, row_key ORDER BY cdc_lsn) > 10000000000000, true)
