WITH runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
)
SELECT workflow, scheduled_for::DATE AS day,
       count(*) FILTER (status = 'success') AS n_success, count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'failed') AS n_failed, count(*) FILTER (status = 'unknown') AS n_unknown,
       n_failed / nullif(n_success + n_failed, 0) AS failure_rate,
       median(epoch_us(ended_at) - epoch_us(started_at))
           FILTER (status = 'success' AND ended_at >= started_at) / 1e6 AS median_s
FROM runs GROUP BY workflow, day
