WITH steps AS (
    SELECT task_id, lag(slot) OVER (PARTITION BY task_id ORDER BY slot) AS previous, slot - previous AS step
    FROM (SELECT DISTINCT task_id, epoch_us(scheduled_for) AS slot FROM task_runs)
), intervals AS (
    SELECT task_id, step AS usual FROM steps WHERE step IS NOT NULL
    GROUP BY task_id, step HAVING count(*) >= 3
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY count(*) DESC, step) = 1
)
SELECT task_id, make_timestamp(previous + usual) AS first_missed,
       make_timestamp(previous + (step - 1) // usual * usual) AS last_missed,
       (step - 1) // usual AS missed, usual / 1e6 AS interval_s
FROM steps JOIN intervals USING (task_id) WHERE step > usual
