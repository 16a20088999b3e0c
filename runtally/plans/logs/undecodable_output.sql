WITH outputs AS (
    SELECT run_id, task_id, octet_length(content) AS n_bytes,
           -- In hex: a stretch of well-formed UTF-8 sequences, or else one bad byte.
           regexp_extract_all(hex(content),
               '(?:[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB].'
               || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].)+|..') AS parts
    FROM run_outputs LEFT JOIN task_runs USING (run_id) LEFT JOIN tasks USING (task_id)
    WHERE encoding IS DISTINCT FROM 'latin-1'
), pieces AS (
    SELECT run_id, task_id, n_bytes, generate_subscripts(parts, 1) AS place, unnest(parts) AS piece FROM outputs
), placed AS (
    SELECT *, 1 + sum(len(list_filter(regexp_extract_all(piece, '..'), lambda b: b = '0A')))
                  OVER (PARTITION BY run_id ORDER BY place) AS line_no
    FROM pieces
)
SELECT run_id, task_id, n_bytes, count(*) AS bad_bytes, count(DISTINCT line_no) AS bad_lines,
       min(line_no)::BIGINT AS first_bad_line
FROM placed WHERE length(piece) = 2 AND piece >= '80' GROUP BY ALL
