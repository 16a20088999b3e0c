WITH RECURSIVE runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), down AS (
    SELECT task_id, scheduled_for::DATE AS day, last(run_id ORDER BY started_at, run_id) AS run_id
    FROM runs GROUP BY task_id, day HAVING last(status ORDER BY started_at, run_id) = 'failed'
), stuck AS (
    SELECT wait_id, task_id, scheduled_for::DATE AS day FROM waits
    WHERE wait_id NOT IN (SELECT wait_id FROM pokes WHERE error_type IS NOT NULL OR exit_code = 0)
), reached(sensor_id, task_id, hops) USING KEY (sensor_id, task_id) AS (
    SELECT DISTINCT task_id, task_id, 0 FROM stuck
    UNION ALL
    SELECT DISTINCT r.sensor_id, l.upstream_id, r.hops + 1
    FROM reached r JOIN task_links l ON l.task_id = r.task_id
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.reached seen WHERE seen.sensor_id = r.sensor_id AND seen.task_id = l.upstream_id
    )
), causes AS (
    SELECT sensor_id, day, task_id AS cause_id, hops, run_id AS cause_run_id
    FROM reached JOIN down USING (task_id) WHERE hops > 0
    QUALIFY row_number() OVER (PARTITION BY sensor_id, day ORDER BY hops, task_id) = 1
)
SELECT wait_id, cause_id, hops, cause_run_id
FROM stuck s LEFT JOIN causes c ON c.sensor_id = s.task_id AND c.day = s.day
