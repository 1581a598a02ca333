-- uses: attempt_sides as sides, scored_sides
SELECT
    a.* EXCLUDE (obstacle),
    coalesce(obstacle, CASE WHEN transactions IS NULL THEN 'no_row' WHEN break_rate > 0.05 THEN 'too_high' ELSE 'pass' END)
        AS outcome,
    transactions, breaks, break_rate, amount_at_risk
FROM attempts_made a
LEFT JOIN scored_sides ON obstacle IS NULL AND as_of = run_date AND business_date = run_date - 1
