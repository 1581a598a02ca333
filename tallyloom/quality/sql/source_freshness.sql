WITH loads AS (
    SELECT 'cdc_events' AS source_name, loaded_at FROM cdc_events
    UNION
    SELECT 'settlements', loaded_at FROM settlements
),
ages AS (
    SELECT
        CAST(run_time AS DATE) AS run_date, limits.*, max(loaded_at) AS newest_loaded_at,
        epoch_us(any_value(run_time)) - epoch_us(max(loaded_at)) AS age
    FROM generate_series(TIMESTAMP '2026-03-02 06:00', TIMESTAMP '2026-03-29 06:00', INTERVAL 1 DAY) runs(run_time)
    JOIN (VALUES ('cdc_events', 30, 120), ('settlements', 26 * 60, 50 * 60)) limits(source_name, warn, error) ON true
    LEFT JOIN loads ON loads.source_name = limits.source_name AND epoch_us(loaded_at) <= epoch_us(run_time)
    GROUP BY ALL
)
SELECT
    run_date, source_name, newest_loaded_at, age // 1000000 AS age_seconds,
    CASE WHEN age IS NULL OR age / 6e7 > error THEN 'error' WHEN age / 6e7 > warn THEN 'warn' ELSE 'pass' END AS grade
FROM ages
