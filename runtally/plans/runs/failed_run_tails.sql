WITH runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), lines AS (
    SELECT DISTINCT run_id, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM run_lines
)
SELECT run_id, line_no, (row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC))::INTEGER AS from_end,
       exit_code, line
FROM runs JOIN lines USING (run_id) WHERE status = 'failed' AND line <> ''
QUALIFY from_end <= 5
