-- uses: last_two_sides as sides, reconciled_sides
WITH yesterday AS (SELECT * EXCLUDE (as_of) FROM reconciled_sides WHERE as_of = DATE '2026-03-28'),
today AS (SELECT * EXCLUDE (as_of) FROM reconciled_sides WHERE as_of = DATE '2026-03-29')
SELECT
    transaction_id,
    CASE WHEN o.break_type IS NULL THEN 'added' WHEN n.break_type IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    o.break_type AS old_break_type,
    n.break_type AS new_break_type,
    o.amount_at_risk AS old_amount_at_risk,
    n.amount_at_risk AS new_amount_at_risk
FROM (FROM yesterday EXCEPT FROM today) o FULL JOIN (FROM today EXCEPT FROM yesterday) n USING (transaction_id)
