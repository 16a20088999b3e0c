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
SELECT run_id, task_id, exit_code, status,
       CASE WHEN status = 'success' THEN coalesce((
           SELECT arg_max(line, line_no) FROM lines l WHERE l.run_id = r.run_id AND contains(line, keyword)
       ), '') END AS output
FROM runs r WHERE keyword IS NOT NULL
