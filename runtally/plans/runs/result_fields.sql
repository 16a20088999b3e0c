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
    SELECT run_id, string_split(arg_max(line, line_no), ' ') AS pieces
    FROM runs JOIN lines USING (run_id) WHERE status = 'success' AND contains(line, keyword) GROUP BY run_id
), fields AS (
    SELECT run_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece FROM results
)
SELECT run_id, split_part(piece, '=', 1) AS name, piece[length(name) + 2:] AS value,
       CASE WHEN regexp_full_match(value, '-?[0-9]{1,18}') THEN value::BIGINT END AS number
FROM fields WHERE regexp_matches(piece, '^[A-Za-z_]+=')
QUALIFY row_number() OVER (PARTITION BY run_id, name ORDER BY place DESC) = 1
