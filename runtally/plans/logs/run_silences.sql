WITH lines AS (
    SELECT DISTINCT run_id, line_no, line, logged_at FROM run_lines WHERE logged_at IS NOT NULL
)
SELECT a.run_id, a.line_no, a.line, a.logged_at AS silent_from,
       (epoch_us(b.logged_at) - epoch_us(a.logged_at)) / 1e6 AS silent_s
FROM lines a JOIN lines b ON b.run_id = a.run_id AND b.line_no = a.line_no + 1
WHERE silent_s >= 600
QUALIFY row_number() OVER (PARTITION BY a.run_id ORDER BY silent_s DESC, a.line_no) = 1
