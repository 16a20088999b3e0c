SELECT DISTINCT run_id, line_no, logged_at, task_id, workflow,
       regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
FROM run_lines LEFT JOIN task_runs USING (run_id) LEFT JOIN tasks USING (task_id)
WHERE contains(run_lines.line, 'ERROR')
