-- uses: staged_deliveries
WITH changes AS (
    SELECT source_table, row_key, cdc_lsn, min(loaded_at) AS arrival
    FROM staged_deliveries
    WHERE row_key IS NOT NULL AND cdc_lsn IS NOT NULL
    GROUP BY ALL
),
events AS (
    SELECT source_table, loaded_at, 'delivery' AS kind, row_key IS NULL OR cdc_lsn IS NULL AS flagged
    FROM staged_deliveries
    UNION ALL
    SELECT source_table, arrival, 'change', EXISTS (
        FROM changes later
        WHERE later.source_table = own.source_table AND later.row_key = own.row_key
          AND later.cdc_lsn > own.cdc_lsn AND later.arrival < own.arrival
    )
    FROM changes own
)
SELECT
    source_table,
    CAST(timezone('UTC', loaded_at) AS DATE) AS load_date,
    count(*) FILTER (kind = 'delivery') AS deliveries,
    count(*) FILTER (kind = 'delivery' AND flagged) AS invalid,
    count(*) FILTER (kind = 'change') AS new_changes,
    deliveries - invalid - new_changes AS redeliveries,
    count(*) FILTER (kind = 'change' AND flagged) AS out_of_order
FROM events
GROUP BY source_table, load_date
