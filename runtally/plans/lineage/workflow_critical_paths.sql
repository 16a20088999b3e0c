WITH RECURSIVE spans AS (
    SELECT task_id, scheduled_for, started_at, ended_at FROM task_runs
    UNION ALL
    SELECT task_id, scheduled_for, started_at, (
        SELECT arg_min(poked_at, poke_no) FROM pokes p
        WHERE p.wait_id = w.wait_id AND (exit_code = 0 OR error_type IS NOT NULL)
    ) FROM waits w
), stages AS (
    SELECT workflow, scheduled_for, task_id, min(started_at) AS started_at, max(ended_at) AS ended_at
    FROM spans JOIN tasks USING (task_id) WHERE ended_at >= started_at GROUP BY ALL
), previous AS (
    SELECT s.scheduled_for, s.task_id, u.task_id AS previous_id, u.ended_at AS previous_end
    FROM stages s JOIN task_links l ON l.task_id = s.task_id
    JOIN stages u ON u.task_id = l.upstream_id AND u.workflow = s.workflow
                 AND u.scheduled_for = s.scheduled_for AND u.ended_at < s.ended_at
    QUALIFY row_number() OVER (PARTITION BY s.scheduled_for, s.task_id ORDER BY u.ended_at DESC, u.task_id) = 1
), steps AS (
    SELECT scheduled_for, first(task_id ORDER BY ended_at DESC, task_id) AS task_id, 1 AS step
    FROM stages GROUP BY workflow, scheduled_for
    UNION ALL
    SELECT scheduled_for, previous_id, step + 1 FROM steps JOIN previous USING (scheduled_for, task_id)
)
SELECT workflow, scheduled_for, step, task_id, started_at, ended_at,
       (epoch_us(started_at) - epoch_us(previous_end)) / 1e6 AS idle_s
FROM steps JOIN stages USING (scheduled_for, task_id) LEFT JOIN previous USING (scheduled_for, task_id)
