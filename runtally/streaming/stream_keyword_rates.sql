WITH timely AS (
    SELECT DISTINCT run_id, line_no, logged_at, line FROM run_lines
    WHERE shipped_at BETWEEN logged_at AND logged_at + INTERVAL 60 MINUTE
)
SELECT date_trunc('hour', logged_at) AS hour_start, workflow, count(*) AS n_lines,
       count(*) FILTER (contains(line, 'WARN')) AS n_warn, count(*) FILTER (contains(line, 'ERROR')) AS n_error
FROM timely LEFT JOIN task_runs USING (run_id) LEFT JOIN tasks USING (task_id) GROUP BY ALL
