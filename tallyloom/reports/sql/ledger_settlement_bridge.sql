-- uses: cash_positions
SELECT business_date, currency, CAST(sum(COLUMNS(* EXCLUDE (business_date, currency))) AS DECIMAL(22, 2))
FROM (
    SELECT
        business_date,
        currency,
        charged AS expected_total,
        if(break_type = 'AWAITING_SETTLEMENT', settled - charged, 0) AS awaiting_diff,
        if(break_type = 'MISSING_SETTLEMENT', settled - charged, 0) AS missing_diff,
        if(break_type = 'AMOUNT_MISMATCH', settled - charged, 0) AS mismatch_diff,
        if(break_type = 'DUPLICATE_SETTLEMENT', settled - charged, 0) AS duplicate_diff,
        if(break_type = 'ORPHAN_SETTLEMENT', settled - charged, 0) AS orphan_diff,
        if(break_type = 'STATUS_MISMATCH', settled - charged, 0) AS status_diff,
        if(break_type = 'MATCHED', settled - charged, 0) AS matched_diff,
        settled AS settled_total
    FROM cash_positions
)
GROUP BY business_date, currency
