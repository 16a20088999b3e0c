WITH timely AS (
    SELECT run_id, run_started_at, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM run_lines WHERE shipped_at BETWEEN run_started_at AND run_started_at + INTERVAL 24 HOUR
)
SELECT run_id, run_started_at, max(line_no) FILTER (contains(line, 'RESULT')) AS line_no,
       coalesce(arg_max(line, line_no) FILTER (contains(line, 'RESULT')), '') AS output
FROM timely GROUP BY run_id, run_started_at
