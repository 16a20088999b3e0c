WITH limits AS (
    SELECT wait_id, started_at + to_seconds(timeout_s) AS deadline FROM waits
), decided AS (
    SELECT wait_id, CASE WHEN error_type IS NULL THEN 'ready' ELSE 'error' END AS state, poked_at
    FROM pokes JOIN limits USING (wait_id)
    WHERE (error_type IS NOT NULL OR exit_code = 0) AND poked_at <= least(deadline, TIMESTAMP '2025-03-31')
    QUALIFY row_number() OVER (PARTITION BY wait_id ORDER BY poke_no) = 1
)
SELECT wait_id,
       coalesce(state, CASE WHEN deadline <= TIMESTAMP '2025-03-31' THEN 'timed_out' ELSE 'waiting' END) AS state,
       coalesce(poked_at, CASE WHEN deadline <= TIMESTAMP '2025-03-31' THEN deadline END) AS closed_at
FROM limits LEFT JOIN decided USING (wait_id)
