-- uses: staged_deliveries
SELECT
    source_table,
    date_trunc('hour', cdc_source_ts) AS hour_start,
    count(*) AS deliveries,
    count(*) FILTER (cdc_op = 'r') AS snapshots,
    count(*) FILTER (cdc_op = 'c') AS inserts,
    count(*) FILTER (cdc_op = 'u') AS updates,
    count(*) FILTER (cdc_op = 'd') AS deletes,
    max(delay) AS max_delay_ms,
    count(*) FILTER (delay > 30 * 60 * 1000) AS late_deliveries
FROM (SELECT *, epoch_us(loaded_at) // 1000 - epoch_ms(cdc_source_ts) AS delay FROM staged_deliveries)
WHERE cdc_source_ts IS NOT NULL
GROUP BY ALL
