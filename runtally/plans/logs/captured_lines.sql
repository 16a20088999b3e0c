WITH decoded AS (
    SELECT run_id, CASE WHEN encoding = 'latin-1' THEN array_to_string(list_transform(
        regexp_extract_all(hex(content), '..'), lambda p: chr(('0x' || p)::INTEGER)
    ), '') ELSE array_to_string(list_transform(
        -- In hex: a stretch of well-formed UTF-8 sequences, or else one bad byte.
        regexp_extract_all(hex(content),
            '(?:[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB].'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].)+|..'),
        lambda p: CASE WHEN length(p) = 2 AND p >= '80' THEN '\x' || lower(p) ELSE decode(unhex(p)) END
    ), '') END AS text
    FROM run_outputs LEFT JOIN task_runs USING (run_id) LEFT JOIN tasks USING (task_id)
), split AS (
    SELECT run_id, string_split(regexp_replace(text, '\n$', ''), chr(10)) AS parts
    FROM decoded WHERE text <> ''
), lines AS (
    SELECT run_id, generate_subscripts(parts, 1)::BIGINT AS line_no,
           regexp_replace(unnest(parts), '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM split
)
SELECT * FROM lines
