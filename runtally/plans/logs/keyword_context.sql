WITH lines AS (
    SELECT DISTINCT run_id, line_no, line, coalesce(contains(line, 'ERROR'), false) AS is_match FROM run_lines
), shown AS (
    SELECT * FROM lines
    QUALIFY bool_or(is_match) OVER (PARTITION BY run_id ORDER BY line_no RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING)
), grouped AS (
    SELECT *, line_no - row_number() OVER (PARTITION BY run_id ORDER BY line_no) AS skipped FROM shown
)
SELECT run_id, line_no, dense_rank() OVER (PARTITION BY run_id ORDER BY skipped) AS excerpt, is_match, line
FROM grouped
