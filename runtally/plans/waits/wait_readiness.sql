WITH decided AS (
    SELECT wait_id, CASE WHEN error_type IS NULL THEN 'ready' ELSE 'error' END AS state,
           poke_no AS decided_no, poked_at AS decided_at, error_type
    FROM pokes WHERE error_type IS NOT NULL OR exit_code = 0
    QUALIFY row_number() OVER (PARTITION BY wait_id ORDER BY poke_no) = 1
)
SELECT wait_id, coalesce(state, 'waiting') AS state, decided_no, decided_at, error_type
FROM (SELECT DISTINCT wait_id FROM pokes) LEFT JOIN decided USING (wait_id)
