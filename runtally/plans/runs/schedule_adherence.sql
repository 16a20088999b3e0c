WITH declared AS (
    SELECT task_id,
           unnest(range(first_slot, least(ends_at, TIMESTAMP '2025-03-31'), to_minutes(every_minutes))) AS slot
    FROM task_schedules WHERE every_minutes > 0
), due AS (
    SELECT DISTINCT task_id, slot, true AS is_due FROM declared
), served AS (
    SELECT task_id, scheduled_for AS slot, true AS is_served FROM task_runs
    UNION SELECT task_id, scheduled_for, true FROM waits
)
SELECT task_id, slot::DATE AS day, count(is_due) AS n_due,
       count(*) FILTER (is_served IS NULL) AS n_missed,
       count(*) FILTER (is_due IS NULL) AS n_unscheduled,
       min(slot) FILTER (is_served IS NULL) AS first_missed,
       max(slot) FILTER (is_served IS NULL) AS last_missed
FROM due FULL JOIN served USING (task_id, slot)
WHERE slot >= TIMESTAMP '2025-03-03' AND slot < TIMESTAMP '2025-03-31'
GROUP BY ALL
