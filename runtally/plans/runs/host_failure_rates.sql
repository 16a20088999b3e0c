WITH runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), rated AS (
    SELECT host, (status = 'failed')::INTEGER AS failed, avg(failed) OVER (PARTITION BY task_id) AS rate
    FROM runs WHERE host IS NOT NULL AND status IN ('success', 'failed')
)
SELECT host, count(*) AS runs, sum(failed)::BIGINT AS failures, round(sum(rate), 6) AS expected,
       round((sum(failed) - sum(rate)) / nullif(sqrt(sum(rate * (1 - rate))), 0), 6) AS score
FROM rated GROUP BY host
