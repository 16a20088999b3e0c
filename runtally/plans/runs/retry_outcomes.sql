WITH runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), slots AS (
    SELECT task_id, scheduled_for, count(*) AS attempts, count(*) FILTER (status = 'failed') AS failures,
           last(run_id ORDER BY attempt, run_id) AS final_run_id, last(status ORDER BY attempt, run_id) AS status,
           sum(epoch_us(ended_at) - epoch_us(started_at)) FILTER (status = 'failed' AND ended_at > started_at) AS lost
    FROM runs GROUP BY task_id, scheduled_for
)
SELECT * EXCLUDE (lost), status = 'success' AND failures > 0 AS recovered, coalesce(lost, 0) / 1e6 AS lost_s
FROM slots
