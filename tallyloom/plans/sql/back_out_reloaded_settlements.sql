-- uses: repair_sides as sides, reconciled_sides
WITH lost AS (
    SELECT transaction_id, count(*) AS rows_backed_out,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount_backed_out
    FROM loaded_lines
    WHERE NOT is_kept
    GROUP BY transaction_id
)
SELECT lost.transaction_id, o.business_date, rows_backed_out, amount_backed_out,
       o.break_type AS old_break_type, n.break_type AS new_break_type,
       o.amount_at_risk AS old_amount_at_risk, n.amount_at_risk AS new_amount_at_risk
FROM lost
JOIN reconciled_sides o ON o.transaction_id = lost.transaction_id AND o.as_of = DATE '2026-03-29'
LEFT JOIN reconciled_sides n ON n.transaction_id = lost.transaction_id AND n.as_of = DATE '2026-03-30'
