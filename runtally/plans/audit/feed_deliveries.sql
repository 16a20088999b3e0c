WITH records AS (
    SELECT feed, load_date, count(*) AS copies, min(loaded_at) AS landed_at
    FROM staged_rows GROUP BY feed, load_date, record_id, payload
), calendar AS (
    SELECT feed, DATE '2025-03-03' + unnest(range(28))::INTEGER AS load_date
    FROM (SELECT DISTINCT feed FROM staged_rows)
)
SELECT feed, load_date, coalesce(sum(copies), 0)::BIGINT AS n_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated,
       count(*) FILTER (landed_at::DATE - load_date > 1) AS late, max(landed_at) AS complete_at
FROM (FROM records UNION ALL BY NAME FROM calendar) GROUP BY feed, load_date
