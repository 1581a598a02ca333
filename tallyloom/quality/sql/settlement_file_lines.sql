-- The data lines of the waiting settlement files, typed, each with what is wrong with it.
WITH split AS (
    SELECT
        file_name, line_no,
        [
            nullif(if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]), '')
            FOR piece IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,]*),')
        ] AS fields
    FROM (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_name, regexp_split_to_array(body, '\r?\n') AS lines FROM settlement_files)
    )
    WHERE line_no > 1 AND line != ''
)
SELECT
    fields[1] AS settlement_id,
    fields[2] AS transaction_id,
    try_cast(fields[3] AS DECIMAL(12, 2)) AS amount,
    fields[4] AS currency,
    try_cast(fields[5] AS DECIMAL(12, 2)) AS fee,
    try_cast(fields[6] AS TIMESTAMPTZ) AS settled_at,
    try_cast(fields[7] AS DATE) AS batch_date,
    file_name,
    line_no,
    CASE
        WHEN len(fields) != 7 THEN 'field_count'
        WHEN [amount IS NULL, fee IS NULL, settled_at IS NULL, batch_date IS NULL]
            != [fields[3] IS NULL, fields[5] IS NULL, fields[6] IS NULL, fields[7] IS NULL] THEN 'bad_value'
    END AS reason
FROM split
