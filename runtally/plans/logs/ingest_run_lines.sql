SELECT run_id, line_no, task_id, run_started_at::DATE AS run_day,
       regexp_replace(l.line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line, count(*) AS copies,
       CASE WHEN task_id IS NULL THEN 'unknown_run' WHEN l.line IS NULL THEN 'no_text' END AS reason
FROM run_lines l LEFT JOIN task_runs USING (run_id)
GROUP BY run_id, line_no, task_id, run_day, l.line
