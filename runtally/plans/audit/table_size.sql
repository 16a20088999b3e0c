SELECT 'run_lines' AS table_name, count(*) AS count FROM run_lines
