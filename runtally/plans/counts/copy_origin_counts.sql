WITH RECURSIVE chain AS (
    SELECT table_name, copy_of AS ancestor FROM catalog_tables WHERE copy_of IS NOT NULL
    UNION
    SELECT chain.table_name, c.copy_of FROM chain JOIN catalog_tables c ON c.table_name = ancestor
    WHERE c.copy_of IS NOT NULL
), traced AS (
    SELECT chain.table_name,
           max(ancestor) FILTER (c.table_name IS NOT NULL AND c.copy_of IS NULL) AS origin,
           bool_or(c.table_name IS NULL) AS broken, count(*) AS ancestors
    FROM chain LEFT JOIN catalog_tables c ON c.table_name = ancestor GROUP BY ALL
), usable AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts
    GROUP BY ALL HAVING max(count) <> 0
), latest AS (
    SELECT table_name, arg_max(count, insert_ts) AS count FROM usable GROUP BY ALL
)
SELECT t.table_name,
       CASE WHEN origin IS NOT NULL THEN 'resolved' WHEN broken THEN 'broken' ELSE 'cycle' END AS state,
       origin, CASE WHEN origin IS NOT NULL THEN ancestors::INTEGER END AS hops,
       own.count, o.count AS origin_count, o.count - own.count AS behind
FROM traced t LEFT JOIN latest own USING (table_name) LEFT JOIN latest o ON o.table_name = origin
