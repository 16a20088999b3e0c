WITH lines AS (
    SELECT shipped_at::DATE AS day, (epoch_us(shipped_at) - epoch_us(logged_at)) / 1e6 AS delay_s,
           count(*) AS copies
    FROM run_lines GROUP BY run_id, line_no, logged_at, shipped_at
)
SELECT day, count(*) AS n_lines, sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (delay_s IS NULL OR delay_s < 0) AS bad_clock,
       count(*) FILTER (delay_s > 60) AS over_minute, count(*) FILTER (delay_s > 3600) AS over_hour,
       count(*) FILTER (delay_s > 86400) AS over_day, max(delay_s) AS longest_s
FROM lines GROUP BY day
