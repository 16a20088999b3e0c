WITH usable AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts
    GROUP BY ALL HAVING max(count) <> 0
), sizes AS (
    SELECT db_name, team,
           CASE WHEN dropped_at < TIMESTAMP '2025-03-31' THEN 0 ELSE (
               SELECT arg_max(count, insert_ts) FROM usable u
               WHERE u.table_name = c.table_name AND insert_ts < TIMESTAMP '2025-03-31') END AS size_now,
           CASE WHEN dropped_at < TIMESTAMP '2025-03-24' THEN 0 ELSE (
               SELECT arg_max(count, insert_ts) FROM usable u
               WHERE u.table_name = c.table_name AND insert_ts < TIMESTAMP '2025-03-24') END AS size_before
    FROM catalog_tables c
)
SELECT ['team', 'database', 'all'][1 + grouping(db_name) + grouping(team)] AS level, db_name, team,
       count(*) AS n_tables, coalesce(sum(size_now), 0)::BIGINT AS rows_now,
       coalesce(sum(size_before), 0)::BIGINT AS rows_before, rows_now - rows_before AS growth
FROM sizes GROUP BY ROLLUP (db_name, team)
