WITH usable AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts
    GROUP BY ALL HAVING max(count) <> 0
), runs AS (
    SELECT r.*, t.* EXCLUDE (task_id),
           CASE WHEN exit_code IS NULL THEN 'unknown'
                WHEN list_contains(skip_codes, exit_code) THEN 'skipped'
                WHEN exit_code = 0 THEN 'success' ELSE 'failed' END AS status
    FROM task_runs r LEFT JOIN tasks t USING (task_id)
), steps AS (
    SELECT table_name, insert_ts, lag(insert_ts) OVER w AS previous_ts, count - lag(count) OVER w AS audited
    FROM usable WHERE table_name IN (SELECT table_name FROM tasks WHERE kind = 'command')
    WINDOW w AS (PARTITION BY table_name ORDER BY insert_ts) QUALIFY previous_ts IS NOT NULL
), reports AS (
    SELECT run_id, arg_max(line, line_no) AS report FROM run_lines WHERE contains(line, 'rows=') GROUP BY ALL
), loads AS (
    SELECT run_id, table_name, ended_at,
           nullif(regexp_extract(report[instr(report, 'rows='):], '^rows=([0-9]{1,12})( |$)', 1), '')::BIGINT AS number
    FROM runs LEFT JOIN reports USING (run_id) WHERE kind = 'command' AND status = 'success'
)
SELECT s.table_name, insert_ts, audited, count(run_id) AS loads, count(run_id) - count(number) AS unreported,
       coalesce(sum(number), 0)::BIGINT AS reported,
       CASE WHEN unreported = 0 THEN audited - reported END AS difference
FROM steps s LEFT JOIN loads l
  ON l.table_name = s.table_name AND ended_at > previous_ts AND ended_at <= insert_ts
GROUP BY s.table_name, insert_ts, audited
