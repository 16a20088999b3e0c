WITH usable AS (
    SELECT table_name, insert_ts, max(count) AS count FROM table_counts
    GROUP BY ALL HAVING max(count) <> 0
), steps AS (
    SELECT table_name, insert_ts,
           (count - lag(count) OVER w) / ((epoch_us(insert_ts) - epoch_us(lag(insert_ts) OVER w)) / 86400e6) AS rate
    FROM usable WINDOW w AS (PARTITION BY table_name ORDER BY insert_ts)
    QUALIFY rate IS NOT NULL
), usual AS (
    SELECT table_name, median(rate) AS usual_rate FROM steps GROUP BY ALL HAVING count(*) >= 8
), spreads AS (
    SELECT table_name, usual_rate, median(abs(rate - usual_rate)) AS spread
    FROM steps JOIN usual USING (table_name) GROUP BY ALL
)
SELECT table_name, insert_ts, rate, usual_rate, spread, (rate - usual_rate) / nullif(spread, 0) AS score
FROM steps JOIN spreads USING (table_name)
