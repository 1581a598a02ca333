-- uses: daily_scorecard
WITH earlier AS (
    SELECT
        d.business_date, d.break_rate, d.business_date - e.business_date AS days_back,
        e.breaks, e.transactions - e.awaiting_settlement AS due, e.amount_at_risk,
        count(*) FILTER (e.break_rate > 0.05) OVER (PARTITION BY d.business_date ORDER BY days_back) AS bad_days_since
    FROM daily_scorecard d JOIN daily_scorecard e ON e.business_date <= d.business_date
)
SELECT
    business_date, break_rate,
    CAST(sum(breaks) FILTER (days_back < 7) AS BIGINT) AS week_breaks,
    CAST(week_breaks AS DOUBLE) / greatest(sum(due) FILTER (days_back < 7), 1) AS week_break_rate,
    CAST(count(*) FILTER (bad_days_since = days_back + 1) AS INTEGER) AS days_above_limit,
    CAST(coalesce(sum(amount_at_risk), 0) AS DECIMAL(22, 2)) AS cumulative_at_risk
FROM earlier
GROUP BY business_date, break_rate
