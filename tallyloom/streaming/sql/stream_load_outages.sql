SELECT topic, silent_from, silent_until, micros // 1000000 AS silent_seconds,
       if(micros > 7200e6, 'error', 'warn') AS grade
FROM (
    SELECT
        string_split(file_name, '/')[2] AS topic,
        loaded_at AS silent_from,
        lead(loaded_at) OVER (PARTITION BY topic ORDER BY loaded_at) AS silent_until,
        epoch_us(silent_until) - epoch_us(silent_from) AS micros
    FROM cdc_events
)
WHERE micros > 1800e6
