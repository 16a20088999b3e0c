WITH decided AS (
    SELECT wait_id, CASE WHEN error_type IS NULL THEN 'ready' ELSE 'error' END AS state,
           poke_no AS decided_no, poked_at AS decided_at, error_type
    FROM pokes WHERE error_type IS NOT NULL OR exit_code = 0
    QUALIFY row_number() OVER (PARTITION BY wait_id ORDER BY poke_no) = 1
), spent AS (
    SELECT wait_id, count(DISTINCT poke_no) AS probes, count(DISTINCT poke_no) FILTER (poke_no > decided_no) AS wasted
    FROM pokes LEFT JOIN decided USING (wait_id) GROUP BY wait_id
)
SELECT task_id, count(*) AS n_waits,
       count(*) FILTER (state = 'ready') AS n_ready, count(*) FILTER (state = 'error') AS n_error,
       coalesce(sum(probes - wasted), 0)::BIGINT AS needed_pokes, coalesce(sum(wasted), 0)::BIGINT AS wasted_pokes,
       median(epoch_us(decided_at) - epoch_us(started_at)) FILTER (state = 'ready') / 1e6 AS median_wait_s
FROM waits LEFT JOIN decided USING (wait_id) LEFT JOIN spent USING (wait_id) GROUP BY task_id
