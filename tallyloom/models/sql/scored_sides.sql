-- The scorecard of each as_of.
-- uses: reconciled_sides
SELECT
    as_of,
    business_date,
    count(*) AS transactions,
    count(*) FILTER (break_type = 'MATCHED') AS matched,
    count(*) FILTER (break_type = 'AWAITING_SETTLEMENT') AS awaiting_settlement,
    count(*) FILTER (is_break) AS breaks,
    count(*) FILTER (break_type = 'MISSING_SETTLEMENT') AS missing_settlement,
    count(*) FILTER (break_type = 'AMOUNT_MISMATCH') AS amount_mismatch,
    count(*) FILTER (break_type = 'DUPLICATE_SETTLEMENT') AS duplicate_settlement,
    count(*) FILTER (break_type = 'ORPHAN_SETTLEMENT') AS orphan_settlement,
    count(*) FILTER (break_type = 'STATUS_MISMATCH') AS status_mismatch,
    CAST(breaks AS DOUBLE) / greatest(transactions - awaiting_settlement, 1) AS break_rate,
    CAST(sum(amount_at_risk) AS DECIMAL(22, 2)) AS amount_at_risk
FROM reconciled_sides
GROUP BY as_of, business_date
