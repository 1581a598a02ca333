-- The attempts of each morning up to the first that finds its batch and fresh sources.
WITH planned AS (
    SELECT DATE '2026-03-11' + CAST(range AS INTEGER) AS run_date, attempt,
           timezone('UTC', run_date + time_of_day) AS attempted_at
    FROM range(8), (VALUES (1, TIME '06:00'), (2, TIME '06:05'), (3, TIME '06:10'), (4, TIME '08:00')) t(attempt, time_of_day)
),
probed AS (
    SELECT
        *,
        (SELECT count(*) FROM settlements WHERE batch_date = run_date - 1 AND loaded_at <= attempted_at) AS batch_lines,
        (SELECT min(epoch_us(attempted_at) - epoch_us(loaded_at)) FROM cdc_events WHERE loaded_at <= attempted_at) AS cdc,
        (SELECT min(epoch_us(attempted_at) - epoch_us(loaded_at)) FROM settlements WHERE loaded_at <= attempted_at) AS csv
    FROM planned
),
graded AS (
    SELECT
        * EXCLUDE (cdc, csv),
        cdc // 1000000 AS cdc_age_seconds,
        CASE WHEN cdc <= 1800e6 THEN 'pass' WHEN cdc <= 7200e6 THEN 'warn' ELSE 'error' END AS cdc_freshness,
        CASE WHEN csv <= 26 * 3600e6 THEN 'pass' WHEN csv <= 50 * 3600e6 THEN 'warn' ELSE 'error' END AS settlement_freshness,
        CASE WHEN batch_lines = 0 THEN 'no_batch' WHEN 'error' IN (cdc_freshness, settlement_freshness) THEN 'stale' END
            AS obstacle
    FROM probed
)
FROM graded
QUALIFY attempt <= coalesce(min(attempt) FILTER (obstacle IS NULL) OVER (PARTITION BY run_date), 4)
