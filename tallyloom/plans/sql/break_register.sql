-- uses: daily_sides as sides, reconciled_sides
SELECT
    transaction_id,
    min(as_of) AS first_seen,
    max(as_of) AS last_seen,
    CAST(count(*) AS INTEGER) AS runs_open,
    first(break_type ORDER BY as_of) AS first_break_type,
    last(break_type ORDER BY as_of) AS last_break_type,
    last(amount_at_risk ORDER BY as_of) AS amount_at_risk,
    nullif(last_seen, DATE '2026-03-29') + 1 AS cleared_on,
    runs_open != last_seen - first_seen + 1 AS reopened
FROM reconciled_sides
WHERE is_break
GROUP BY transaction_id
