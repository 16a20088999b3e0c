WITH usable AS (
    SELECT * FROM (SELECT DISTINCT run_id, chunk_no, content, is_last FROM output_chunks WHERE chunk_no >= 1)
    WINDOW w AS (PARTITION BY run_id ORDER BY chunk_no)
    QUALIFY chunk_no = row_number() OVER w AND count(*) FILTER (is_last) OVER w = is_last::INTEGER
), joined AS (
    SELECT run_id, unhex(string_agg(hex(content), '' ORDER BY chunk_no)) AS content, bool_or(is_last) AS closed
    FROM usable GROUP BY run_id
), whole AS (
    SELECT run_id, closed, array_to_string(list_transform(
        -- In hex: a stretch of well-formed UTF-8 sequences, or else one bad byte.
        regexp_extract_all(hex(content),
            '(?:[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|E[1-9ABCEF][89AB].|ED[89].)[89AB].'
            || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].)+|..'),
        lambda p: CASE WHEN length(p) = 2 AND p >= '80' THEN '\x' || lower(p) ELSE decode(unhex(p)) END
    ), '') AS text
    FROM joined
), decoded AS (
    SELECT run_id, CASE WHEN closed THEN text ELSE regexp_replace(text, '[^\n]+$', '') END AS text FROM whole
), split AS (
    SELECT run_id, string_split(regexp_replace(text, '\n$', ''), chr(10)) AS parts
    FROM decoded WHERE text <> ''
), lines AS (
    SELECT run_id, generate_subscripts(parts, 1)::BIGINT AS line_no,
           regexp_replace(unnest(parts), '[\t-\r\x1c-\x1f\x85\pZ]+$', '') AS line
    FROM split
)
SELECT * FROM lines
