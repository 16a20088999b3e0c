WITH lines AS (
    SELECT DISTINCT run_id, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM run_lines
)
SELECT run_id, max(line_no) FILTER (contains(line, 'RESULT')) AS line_no,
       coalesce(arg_max(line, line_no) FILTER (contains(line, 'RESULT')), '') AS output
FROM lines GROUP BY run_id
