-- uses: staged_deliveries
WITH cells AS (
    FROM (
        SELECT
            source_table, row_key, cdc_lsn,
            CAST(COLUMNS(* EXCLUDE (source_table, row_key, cdc_lsn, file_name, file_row_number, loaded_at)) AS VARCHAR)
        FROM staged_deliveries
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_table, row_key, cdc_lsn))))
),
differing AS (
    SELECT source_table, row_key, cdc_lsn, string_agg(column_name, ',' ORDER BY column_name) AS differing_columns
    FROM (SELECT source_table, row_key, cdc_lsn, column_name FROM cells GROUP BY ALL HAVING count(DISTINCT [cell]) > 1)
    GROUP BY ALL
),
contents AS (
    SELECT source_table, row_key, cdc_lsn, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (file_name, file_row_number, loaded_at) FROM staged_deliveries)
    GROUP BY ALL
)
SELECT source_table, row_key, cdc_lsn, count(*) AS deliveries, variants, differing_columns,
       max(file_name) AS winning_file_name
FROM staged_deliveries
JOIN differing USING (source_table, row_key, cdc_lsn)
JOIN contents USING (source_table, row_key, cdc_lsn)
GROUP BY ALL
