WITH readings AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts GROUP BY ALL
), numbered AS (
    SELECT *, count(nullif(count, 0)) OVER (PARTITION BY table_name ORDER BY insert_ts) AS stretch
    FROM readings
), episodes AS (
    SELECT table_name, stretch, min(insert_ts) AS first_ts, max(insert_ts) AS last_ts, count(*) AS readings
    FROM numbered WHERE count = 0 GROUP BY ALL
)
SELECT e.table_name, first_ts, last_ts, readings, b.count AS count_before, a.count AS count_after,
       CASE WHEN c.table_name IS NULL THEN 'unlisted' WHEN dropped_at <= last_ts THEN 'dropped'
            WHEN b.count IS NULL THEN 'not_filled' WHEN a.count IS NULL THEN 'open'
            WHEN a.count >= b.count THEN 'read_failure' ELSE 'emptied' END AS verdict
FROM episodes e
LEFT JOIN numbered b ON b.table_name = e.table_name AND b.stretch = e.stretch AND b.count <> 0
LEFT JOIN numbered a ON a.table_name = e.table_name AND a.stretch = e.stretch + 1 AND a.count <> 0
LEFT JOIN catalog_tables c ON c.table_name = e.table_name
