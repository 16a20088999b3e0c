WITH lines AS (
    SELECT run_id, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line,
           CASE WHEN shipped_at < '2025-03-28' THEN 1 WHEN shipped_at < '2025-03-29' THEN 2
                WHEN shipped_at < '2025-03-30' THEN 3 ELSE 4 END AS load_no
    FROM run_lines
), winners AS (
    SELECT * FROM lines WHERE contains(line, 'RESULT')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC, load_no) = 1
)
SELECT run_id, line_no, coalesce(line, '') AS output, first_load, load_no AS changed_load
FROM (SELECT run_id, min(load_no) AS first_load FROM lines GROUP BY ALL) LEFT JOIN winners USING (run_id)
