-- uses: daily_sides as sides, scored_sides
SELECT s.as_of AS run_date, s.business_date, s.transactions, s.breaks, s.break_rate, s.amount_at_risk,
       s.breaks - earlier.breaks AS breaks_change
FROM scored_sides s
LEFT JOIN scored_sides earlier ON earlier.business_date = s.business_date AND earlier.as_of = s.as_of - 1
