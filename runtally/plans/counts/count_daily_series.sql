WITH usable AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts
    GROUP BY ALL HAVING max(count) <> 0
), days AS (
    SELECT DATE '2025-03-03' + range::INTEGER AS day FROM range(28)
)
SELECT table_name, day, arg_max(count, insert_ts) AS count, max(insert_ts) AS counted_at,
       (day - max(insert_ts)::DATE)::INTEGER AS age_days
FROM usable JOIN days ON insert_ts::DATE <= day
GROUP BY table_name, day
