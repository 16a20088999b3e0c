SELECT *, TIMESTAMP '2025-03-31' AS insert_ts FROM (
    SELECT 'tasks' AS table_name, count(*) AS count FROM tasks
    UNION ALL SELECT 'task_links', count(*) FROM task_links
    UNION ALL SELECT 'task_schedules', count(*) FROM task_schedules
    UNION ALL SELECT 'task_runs', count(*) FROM task_runs
    UNION ALL SELECT 'run_outputs', count(*) FROM run_outputs
    UNION ALL SELECT 'output_chunks', count(*) FROM output_chunks
    UNION ALL SELECT 'run_lines', count(*) FROM run_lines
    UNION ALL SELECT 'waits', count(*) FROM waits
    UNION ALL SELECT 'pokes', count(*) FROM pokes
    UNION ALL SELECT 'catalog_tables', count(*) FROM catalog_tables
    UNION ALL SELECT 'table_counts', count(*) FROM table_counts
    UNION ALL SELECT 'staged_rows', count(*) FROM staged_rows
    UNION ALL SELECT 'audit_requests', count(*) FROM audit_requests
)
