WITH runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), lines AS (
    SELECT DISTINCT run_id, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM run_lines
), results AS (
    SELECT task_id, ended_at, run_id,
           CASE WHEN status = 'success' THEN coalesce((
               SELECT arg_max(line, line_no) FROM lines l WHERE l.run_id = r.run_id AND contains(line, keyword)
           ), '') END AS output
    FROM runs r WHERE status = 'success' AND keyword IS NOT NULL AND ended_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id, ended_at ORDER BY run_id DESC) = 1
), needs AS (
    SELECT DISTINCT run_id, started_at, upstream_id
    FROM task_runs JOIN task_links USING (task_id) WHERE upstream_id <> task_id
)
SELECT n.run_id, upstream_id, s.run_id AS source_run_id, output
FROM needs n ASOF LEFT JOIN results s ON s.task_id = upstream_id AND started_at >= ended_at
