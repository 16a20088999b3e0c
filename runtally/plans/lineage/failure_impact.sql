WITH RECURSIVE runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), failing AS (
    SELECT task_id FROM runs WHERE exit_code IS NOT NULL
    GROUP BY task_id HAVING last(status ORDER BY started_at, run_id) = 'failed'
), reached(failing_id, task_id, hops) USING KEY (failing_id, task_id) AS (
    SELECT task_id, task_id, 0 FROM failing
    UNION ALL
    SELECT DISTINCT r.failing_id, l.task_id, r.hops + 1
    FROM reached r JOIN task_links l ON l.upstream_id = r.task_id
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reached seen WHERE seen.failing_id = r.failing_id AND seen.task_id = l.task_id
    )
)
SELECT failing_id, task_id, hops, workflow FROM reached LEFT JOIN tasks USING (task_id) WHERE hops > 0
