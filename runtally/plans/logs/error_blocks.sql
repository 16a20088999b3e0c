WITH lines AS (
    SELECT DISTINCT run_id, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM run_lines
), marked AS (
    SELECT *, coalesce(line[1] IN (' ', chr(9)) AND line_no = lag(line_no) OVER w + 1, false) AS continues
    FROM lines WINDOW w AS (PARTITION BY run_id ORDER BY line_no)
), grouped AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY run_id ORDER BY line_no) AS series FROM marked
)
SELECT run_id, min(line_no) AS line_no, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS block
FROM grouped GROUP BY run_id, series
HAVING bool_or(starts_with(line, 'ERROR'))
