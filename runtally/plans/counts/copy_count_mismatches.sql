WITH usable AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts
    GROUP BY ALL HAVING max(count) <> 0
)
SELECT p.table_name, c.insert_ts, copy_of AS source_name, c.count, s.count AS source_count,
       c.count - s.count AS difference,
       (SELECT max(e.insert_ts) FROM usable e
        WHERE e.table_name = copy_of AND e.count = c.count AND e.insert_ts < c.insert_ts) AS in_step_at
FROM catalog_tables p
JOIN usable c ON c.table_name = p.table_name
JOIN usable s ON s.table_name = copy_of AND s.insert_ts = c.insert_ts
WHERE c.count <> s.count
