-- uses: transaction_history
WITH moves AS (
    SELECT
        transaction_id,
        if(is_deleted, 'deleted', status) AS from_state,
        lead(from_state) OVER (PARTITION BY transaction_id ORDER BY cdc_lsn) AS to_state,
        epoch_ms(valid_to) - epoch_ms(valid_from) AS millis
    FROM transaction_history
    QUALIFY NOT is_latest
)
SELECT * EXCLUDE (sorted), sorted[(len(sorted) + 1) // 2] AS median_ms,
       sorted[(95 * len(sorted) + 99) // 100] AS p95_ms, sorted[-1] AS max_ms
FROM (
    SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT transaction_id) AS transactions,
           list(millis ORDER BY millis) FILTER (millis IS NOT NULL) AS sorted
    FROM moves
    GROUP BY ALL
)
