WITH runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), ordered AS (
    SELECT *, row_number() OVER w AS place, count(*) FILTER (status = 'success') OVER w AS successes,
           lead(started_at) OVER w AS next_start
    FROM runs WHERE status IN ('success', 'failed')
    WINDOW w AS (PARTITION BY task_id ORDER BY started_at, run_id)
)
SELECT arg_min(run_id, place) AS first_run_id, task_id, min(started_at) AS started_at, count(*) AS failures,
       arg_max(exit_code, place) AS last_exit_code, last(next_start ORDER BY place) AS recovered_at
FROM ordered WHERE status = 'failed' GROUP BY task_id, successes HAVING count(*) >= 3
