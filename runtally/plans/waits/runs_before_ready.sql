WITH decided AS (
    SELECT wait_id, CASE WHEN error_type IS NULL THEN 'ready' ELSE 'error' END AS state,
           poke_no AS decided_no, poked_at AS decided_at, error_type
    FROM pokes WHERE error_type IS NOT NULL OR exit_code = 0
    QUALIFY row_number() OVER (PARTITION BY wait_id ORDER BY poke_no) = 1
), gates AS (
    SELECT workflow, scheduled_for, CASE WHEN state = 'ready' THEN decided_at END AS ready_at
    FROM waits JOIN tasks USING (task_id) LEFT JOIN decided USING (wait_id)
)
SELECT run_id, count(*) AS gates, count(*) FILTER (ready_at IS NULL OR ready_at > started_at) AS not_passed,
       CASE WHEN count(ready_at) = count(*) THEN max(ready_at) END AS all_ready_at
FROM task_runs JOIN tasks USING (task_id) JOIN gates USING (workflow, scheduled_for)
GROUP BY run_id HAVING not_passed > 0
