WITH readings AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts GROUP BY ALL
), ordered AS (
    SELECT *, lag(count) OVER (PARTITION BY table_name ORDER BY insert_ts) AS last_count FROM readings
)
SELECT r.table_name, r.insert_ts, CASE WHEN r.count = 0 THEN 'zero' ELSE 'drop' END AS kind, r.count,
       b.count AS baseline, b.insert_ts AS baseline_ts
FROM ordered r ASOF JOIN (SELECT * FROM readings WHERE count <> 0) b
  ON r.table_name = b.table_name AND r.insert_ts > b.insert_ts
WHERE CASE WHEN r.count = 0 THEN last_count <> 0 ELSE 10 * r.count::HUGEINT < 9 * b.count::HUGEINT END
