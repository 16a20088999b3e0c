WITH decided AS (
    SELECT wait_id, CASE WHEN error_type IS NULL THEN 'ready' ELSE 'error' END AS state,
           poke_no AS decided_no, poked_at AS decided_at, error_type
    FROM pokes WHERE error_type IS NOT NULL OR exit_code = 0
    QUALIFY row_number() OVER (PARTITION BY wait_id ORDER BY poke_no) = 1
), spans AS (
    SELECT started_at, coalesce(least(decided_at, started_at + to_seconds(timeout_s)), 'infinity') AS ends_at
    FROM waits LEFT JOIN decided USING (wait_id)
), hours AS (
    SELECT TIMESTAMP '2025-03-03' + to_hours(range) AS hour_start FROM range(672)
), instants AS (
    -- The number of open waits can only rise where one starts.
    SELECT hour_start AS instant FROM hours UNION SELECT started_at FROM spans
), levels AS (
    SELECT instant, count(started_at) AS n_open
    FROM instants LEFT JOIN spans ON started_at <= instant AND instant < ends_at GROUP BY instant
)
SELECT hour_start, (SELECT count(*) FROM spans WHERE date_trunc('hour', started_at) = hour_start) AS started,
       arg_min(n_open, instant) AS open_at_start, max(n_open) AS peak_open
FROM hours JOIN levels ON date_trunc('hour', instant) = hour_start GROUP BY hour_start
