WITH lines AS (
    SELECT DISTINCT run_id, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM run_lines
)
SELECT run_id, max(line_no) AS line_no, coalesce(arg_max(line, line_no), '') AS output
FROM (SELECT run_id FROM task_runs UNION SELECT run_id FROM run_lines)
LEFT JOIN (SELECT * FROM lines WHERE contains(line, 'ERROR')) USING (run_id)
GROUP BY run_id
