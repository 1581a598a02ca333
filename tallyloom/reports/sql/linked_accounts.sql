-- uses: account_history
WITH RECURSIVE stars AS (
    SELECT DISTINCT account_id, min(account_id) OVER (PARTITION BY lower(trim(email, ' '))) AS hub
    FROM account_history
    WHERE trim(email, ' ') != ''
),
links(here, there) AS (SELECT account_id, hub FROM stars UNION SELECT hub, account_id FROM stars),
reached(account_id, origin) AS (
    SELECT account_id, account_id FROM account_history
    UNION
    SELECT there, origin FROM reached JOIN links ON here = account_id WHERE origin < there
)
SELECT account_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY account_id
