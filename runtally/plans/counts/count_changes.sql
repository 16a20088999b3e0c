WITH readings AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts GROUP BY ALL
), compared AS (
    SELECT r.*, p.insert_ts AS previous_ts, p.count AS previous_count,
           CASE WHEN r.count <> 0 THEN r.count - p.count END AS delta
    FROM readings r ASOF LEFT JOIN (SELECT * FROM readings WHERE count <> 0) p
      ON r.table_name = p.table_name AND r.insert_ts > p.insert_ts
)
SELECT *, CASE WHEN count = 0 THEN 'zero' WHEN previous_ts IS NULL THEN 'first'
               WHEN delta > 0 THEN 'grew' WHEN delta = 0 THEN 'same' ELSE 'shrank' END AS kind
FROM compared
