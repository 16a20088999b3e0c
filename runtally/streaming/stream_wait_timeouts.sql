WITH limits AS (
    SELECT *, started_at + to_seconds(timeout_s) AS deadline FROM waits
)
SELECT w.wait_id, task_id, deadline, count(DISTINCT poke_no) AS n_pokes
FROM limits w LEFT JOIN pokes p ON p.wait_id = w.wait_id AND poked_at BETWEEN started_at AND deadline
WHERE deadline < greatest((SELECT max(started_at) FROM waits), (SELECT max(poked_at) FROM pokes))
GROUP BY ALL HAVING count(*) FILTER (error_type IS NOT NULL OR exit_code = 0) = 0
