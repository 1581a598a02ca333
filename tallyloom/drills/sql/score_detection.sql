-- uses: drill_sides as sides, reconciled_sides, export_answer_key
SELECT
    *,
    detected - true_positives AS false_positives,
    injected - true_positives AS false_negatives,
    true_positives / nullif(detected, 0) AS precision_rate,
    true_positives / nullif(injected, 0) AS recall_rate
FROM (
    SELECT
        *,
        (SELECT count(*) FROM export_answer_key WHERE expected_break = cases.break_type) AS injected,
        (SELECT count(*) FROM reconciled_sides r WHERE r.as_of = cases.as_of AND r.break_type = cases.break_type)
            AS detected,
        (
            SELECT count(*) FROM reconciled_sides r JOIN export_answer_key USING (transaction_id)
            WHERE r.as_of = cases.as_of AND r.break_type = cases.break_type AND r.break_type = expected_break
        ) AS true_positives
    FROM (
        SELECT unnest([DATE '2026-03-21', DATE '2026-03-22']) AS as_of, break_type
        FROM unnest([
            'MISSING_SETTLEMENT', 'AMOUNT_MISMATCH', 'DUPLICATE_SETTLEMENT', 'ORPHAN_SETTLEMENT', 'STATUS_MISMATCH'
        ]) types(break_type)
    ) cases
)
