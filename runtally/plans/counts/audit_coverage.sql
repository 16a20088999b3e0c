WITH audits AS (
    SELECT table_name, insert_ts, translate(table_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM table_counts WHERE insert_ts <= TIMESTAMP '2025-03-31'
), listed AS (
    SELECT table_name, dropped_at, translate(table_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM catalog_tables
)
SELECT l.table_name, count(DISTINCT insert_ts) AS audits, max(insert_ts) AS last_audit,
       CASE WHEN dropped_at <= TIMESTAMP '2025-03-31' THEN 'dropped' WHEN count(insert_ts) = 0 THEN 'never'
            WHEN max(insert_ts) < TIMESTAMP '2025-03-29' THEN 'overdue' ELSE 'current' END AS state
FROM listed l LEFT JOIN audits USING (folded) GROUP BY l.table_name, dropped_at
UNION ALL
SELECT table_name, count(DISTINCT insert_ts), max(insert_ts), 'unlisted'
FROM audits WHERE folded NOT IN (SELECT folded FROM listed) GROUP BY table_name
