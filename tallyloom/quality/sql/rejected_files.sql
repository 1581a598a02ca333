-- uses: change_file_lines, settlement_file_lines
SELECT
    file_kind, file_name, count(*) AS line_count, count(lines.reason) AS bad_lines,
    min(line_no) FILTER (lines.reason IS NOT NULL) AS first_bad_line, arg_min(lines.reason, line_no) AS reason
FROM (
    SELECT 'cdc' AS file_kind, file_name, line_no, reason FROM change_file_lines
    UNION ALL
    SELECT 'settlement', file_name, line_no, reason FROM settlement_file_lines
) lines
GROUP BY file_kind, file_name
HAVING bad_lines > 0
