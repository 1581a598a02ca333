SELECT
    batch_date,
    count(loaded_at) AS line_count,
    min(loaded_at) AS first_loaded_at,
    count(*) FILTER (timezone('UTC', loaded_at) > batch_date + INTERVAL 31 HOUR) AS late_lines,
    CASE WHEN line_count = 0 THEN 'absent' WHEN late_lines = line_count THEN 'late' ELSE 'on_time' END AS arrival
FROM (
    SELECT batch_date, loaded_at FROM settlements WHERE batch_date IS NOT NULL
    UNION ALL
    SELECT DATE '2026-03-01' + CAST(range AS INTEGER), NULL FROM range(29)
)
GROUP BY batch_date
