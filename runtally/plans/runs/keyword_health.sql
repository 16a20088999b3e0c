WITH runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), lines AS (
    SELECT DISTINCT run_id, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM run_lines
), per_run AS (
    SELECT task_id, run_id, count(DISTINCT line) FILTER (contains(line, keyword)) AS n_values,
           bool_or(contains(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))) AS in_any_case
    FROM runs JOIN lines USING (run_id) WHERE status = 'success' AND keyword IS NOT NULL GROUP BY ALL
)
SELECT task_id, count(*) AS runs, count(*) FILTER (n_values = 0) AS no_match,
       count(*) FILTER (n_values = 0 AND in_any_case) AS case_only,
       count(*) FILTER (n_values = 1) AS one_value, count(*) FILTER (n_values > 1) AS many_values
FROM per_run GROUP BY task_id
