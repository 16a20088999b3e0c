WITH readings AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts GROUP BY ALL
), based AS (
    SELECT wait_id, table_name, started_at, coalesce((
               SELECT arg_max(count, insert_ts) FROM readings r
               WHERE r.table_name = t.table_name AND count <> 0 AND insert_ts <= started_at), 0) AS baseline
    FROM waits JOIN tasks t USING (task_id) WHERE table_name IN (SELECT table_name FROM readings)
)
SELECT wait_id, baseline,
       CASE WHEN count > baseline THEN 'ready' WHEN count < baseline THEN 'error' ELSE 'waiting' END AS state,
       insert_ts AS decided_at, count
FROM based b LEFT JOIN readings r
  ON r.table_name = b.table_name AND insert_ts > started_at AND count <> 0 AND count <> baseline
QUALIFY row_number() OVER (PARTITION BY wait_id ORDER BY insert_ts) = 1
