-- uses: source_freshness, staging_checks, mart_checks, break_rate_gate
WITH preconditions AS (
    SELECT
        DATE '2026-03-28' AS batch_date,
        (SELECT count(*) FROM settlements s WHERE s.batch_date = DATE '2026-03-28') AS batch_lines,
        max(grade) FILTER (source_name = 'cdc_events') AS cdc_freshness,
        max(grade) FILTER (source_name = 'settlements') AS settlement_freshness
    FROM source_freshness
    WHERE run_date = DATE '2026-03-29'
),
built AS (
    SELECT
        (SELECT count(*) FROM (FROM staging_checks UNION ALL FROM mart_checks) WHERE NOT passed) AS failed_checks,
        transactions, breaks, break_rate, amount_at_risk, verdict AS gate
    FROM break_rate_gate
    WHERE business_date = DATE '2026-03-28'
)
SELECT
    *,
    CASE WHEN batch_lines = 0 THEN 'arrival' WHEN gate IS NULL THEN 'freshness'
         WHEN failed_checks > 0 THEN 'checks' WHEN gate != 'pass' THEN 'gate' END AS first_failure
FROM preconditions LEFT JOIN built ON batch_lines > 0 AND 'error' NOT IN (cdc_freshness, settlement_freshness)
