WITH present AS (
    SELECT DISTINCT
        parts.topic, CAST(parts.partition_no AS INTEGER) AS partition_no,
        CAST(parts.first_offset AS BIGINT) + file_row_number - 1 AS log_offset
    FROM (
        SELECT file_row_number,
               regexp_extract(file_name, '([^/]+)\+(\d+)\+(\d+)\.json$', ['topic', 'partition_no', 'first_offset'])
                   AS parts
        FROM cdc_events
    )
    WHERE parts.topic != ''
)
SELECT
    topic, partition_no,
    log_offset + 1 AS gap_start,
    lead(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing_count
FROM present
QUALIFY missing_count > 0
