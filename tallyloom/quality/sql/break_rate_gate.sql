-- uses: daily_scorecard
SELECT
    business_date, transactions, breaks, break_rate, amount_at_risk,
    CASE WHEN break_rate IS NULL THEN 'no_row' WHEN break_rate > 0.05 THEN 'too_high' ELSE 'pass' END AS verdict
FROM (SELECT DATE '2026-03-01' + CAST(range AS INTEGER) AS business_date FROM range(31))
FULL JOIN daily_scorecard USING (business_date)
