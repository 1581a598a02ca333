-- Steps through the polls one by one. "held" is the date on which an account's open version was opened.
-- uses: stage_accounts
WITH RECURSIVE polls AS (
    SELECT * FROM (
        SELECT DISTINCT ON (account_id, run_time) stage_accounts.*, CAST(run_time AS DATE) AS run_date
        FROM stage_accounts
        JOIN generate_series(TIMESTAMP '2026-03-23 06:00', TIMESTAMP '2026-03-29 06:00', INTERVAL 1 DAY) r(run_time)
            ON timezone('UTC', loaded_at) <= run_time
        WHERE account_id IS NOT NULL AND cdc_lsn IS NOT NULL
        ORDER BY cdc_lsn DESC, file_name DESC, file_row_number DESC, loaded_at DESC
    )
    WHERE NOT is_deleted
),
steps(account_id, day, held, held_since, held_before) AS (
    SELECT DISTINCT account_id, DATE '2026-03-22', NULL::DATE, NULL::TIMESTAMP, NULL::DATE FROM polls
    UNION ALL
    SELECT
        s.account_id,
        s.day + 1,
        CASE WHEN p.updated_at > coalesce(s.held_since, '-infinity') THEN p.run_date
             WHEN p.run_date IS NOT NULL THEN s.held END,
        CASE WHEN p.run_date IS NOT NULL THEN greatest(p.updated_at, s.held_since) END,
        s.held
    FROM steps s LEFT JOIN polls p ON p.account_id = s.account_id AND p.run_date = s.day + 1
    WHERE s.day < DATE '2026-03-29'
)
SELECT
    p.account_id, customer_name, email, country, tier, status, created_at, updated_at, cdc_lsn, run_date,
    updated_at AS valid_from,
    coalesce(closing.held_since, closing.day + INTERVAL 6 HOUR) AS valid_to
FROM polls p
JOIN steps opening ON opening.account_id = p.account_id AND opening.day = p.run_date AND opening.held = p.run_date
LEFT JOIN steps closing
    ON closing.account_id = p.account_id AND closing.held_before = p.run_date
    AND closing.held IS DISTINCT FROM p.run_date
