WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[ \t-\r]*[^ \t-\r]+|[ \t-\r]+') AS tokens,
           [('0x' || substr(sha256('42:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS draws
    FROM documents
), decided AS (
    SELECT *, len(tokens) AS n,
           least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut,
           CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
                WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parted AS (
    SELECT *, coalesce(array_to_string(tokens[1:first_cut], ''), '') AS prefix,
           coalesce(array_to_string(tokens[first_cut + 1:second_cut], ''), '') AS middle,
           coalesce(array_to_string(tokens[second_cut + 1:n], ''), '') AS suffix
    FROM decided
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE text END) AS output_sha256,
       sha256(text) AS restored_sha256
FROM parted
