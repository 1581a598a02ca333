-- The lines of the waiting change files that are not blank, each with what is wrong with it.
SELECT *, CASE WHEN NOT json_valid(record) THEN 'invalid_json' END AS reason
FROM (
    SELECT file_name, unnest(lines) AS record, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_name, regexp_split_to_array(body, '\r?\n') AS lines FROM cdc_files)
)
WHERE trim(record, ' ') != ''
