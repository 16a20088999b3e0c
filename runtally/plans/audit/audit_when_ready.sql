WITH decided AS (
    SELECT wait_id, CASE WHEN error_type IS NULL THEN 'ready' ELSE 'error' END AS state,
           poke_no AS decided_no, poked_at AS decided_at, error_type
    FROM pokes WHERE error_type IS NOT NULL OR exit_code = 0
    QUALIFY row_number() OVER (PARTITION BY wait_id ORDER BY poke_no) = 1
), latest AS (
    SELECT table_name AS feed, scheduled_for::DATE AS load_date, wait_id
    FROM waits JOIN tasks USING (task_id)
    WHERE table_name IN (SELECT feed FROM staged_rows)
    QUALIFY row_number() OVER (PARTITION BY feed, load_date ORDER BY started_at DESC, wait_id DESC) = 1
)
SELECT feed, load_date, wait_id, coalesce(state, 'waiting') AS state,
       CASE WHEN state = 'ready' THEN (
           SELECT count(*) FROM staged_rows s WHERE s.feed = l.feed AND s.load_date = l.load_date
       ) END AS count
FROM latest l LEFT JOIN decided USING (wait_id)
