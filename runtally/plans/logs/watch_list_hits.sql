WITH lines AS (
    SELECT DISTINCT run_id, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM run_lines
)
SELECT run_id, line_no, keyword, line
FROM lines JOIN (VALUES ('ERROR'), ('RESULT '), ('sum(*)'), ('100%_ok'), ('résultat')) watched(keyword)
  ON contains(line, keyword)
