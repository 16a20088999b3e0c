WITH readings AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY insert_ts)
            - row_number() OVER (PARTITION BY table_name, count ORDER BY insert_ts) AS stretch
    FROM readings
)
SELECT table_name, min(insert_ts) AS valid_from,
       lead(min(insert_ts)) OVER (PARTITION BY table_name ORDER BY min(insert_ts)) AS valid_to,
       max(insert_ts) AS last_seen, count, count(*) AS readings
FROM numbered GROUP BY table_name, count, stretch
