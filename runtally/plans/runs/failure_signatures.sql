WITH runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), lines AS (
    SELECT DISTINCT run_id, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM run_lines
), errors AS (
    SELECT run_id, arg_max(line, line_no) AS message FROM lines WHERE contains(line, 'ERROR') GROUP BY run_id
)
SELECT regexp_replace(coalesce(message, ''), '[0-9]+', '#', 'g') AS signature, exit_code, count(*) AS runs,
       count(DISTINCT task_id) AS n_tasks, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM runs LEFT JOIN errors USING (run_id) WHERE status = 'failed' GROUP BY ALL
