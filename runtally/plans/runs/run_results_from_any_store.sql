WITH runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), complete AS (
    SELECT run_id, unhex(string_agg(hex(content), '' ORDER BY chunk_no)) AS content
    FROM (SELECT DISTINCT run_id, chunk_no, content, is_last FROM output_chunks)
    GROUP BY run_id
    HAVING min(chunk_no) = 1 AND max(chunk_no) = count(*)
       AND count(*) FILTER (is_last) = 1 AND arg_max(is_last, chunk_no)
), contents AS (
    SELECT run_id, content, 'captured' AS store FROM run_outputs WHERE content IS NOT NULL
    UNION ALL
    SELECT run_id, content, 'chunks' FROM complete
    WHERE run_id NOT IN (SELECT run_id FROM run_outputs WHERE content IS NOT NULL)
), decoded AS (
    SELECT run_id, CASE WHEN encoding = 'latin-1' THEN array_to_string(list_transform(
        regexp_extract_all(hex(content), '..'), lambda p: chr(('0x' || p)::INTEGER)
    ), '') ELSE array_to_string(list_transform(
        -- In hex: a stretch of well-formed UTF-8 sequences, or else one bad byte.
        regexp_extract_all(hex(content),
            '(?:[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB].'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].)+|..'),
        lambda p: CASE WHEN length(p) = 2 AND p >= '80' THEN '\x' || lower(p) ELSE decode(unhex(p)) END
    ), '') END AS text
    FROM contents JOIN runs USING (run_id)
), split AS (
    SELECT run_id, string_split(regexp_replace(text, '\n$', ''), chr(10)) AS parts
    FROM decoded WHERE text <> ''
), lines AS (
    SELECT run_id, generate_subscripts(parts, 1)::BIGINT AS line_no,
           regexp_replace(unnest(parts), '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM split
), shipped AS (
    SELECT run_id, line_no, regexp_replace(line, '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM run_lines WHERE run_id NOT IN (SELECT run_id FROM contents)
), stores AS (
    SELECT run_id, store FROM contents UNION SELECT run_id, 'lines' FROM shipped
)
SELECT run_id, task_id, exit_code, status,
       CASE WHEN status = 'success' THEN coalesce((
           SELECT arg_max(line, line_no) FROM (SELECT * FROM lines UNION ALL SELECT * FROM shipped) l
           WHERE l.run_id = r.run_id AND contains(line, keyword)
       ), '') END AS output,
       store
FROM runs r LEFT JOIN stores USING (run_id) WHERE keyword IS NOT NULL
