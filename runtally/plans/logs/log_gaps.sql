WITH lines AS (
    SELECT DISTINCT run_id, line_no, coalesce(contains(line, 'RESULT'), false) AS matches
    FROM run_lines WHERE line_no >= 1
)
SELECT run_id, lag(line_no, 1, 0) OVER (PARTITION BY run_id ORDER BY line_no) + 1 AS gap_from,
       line_no - 1 AS gap_to, gap_to - gap_from + 1 AS missing,
       NOT bool_or(matches) OVER (PARTITION BY run_id ORDER BY line_no DESC) AS may_hide_result
FROM lines QUALIFY missing > 0
