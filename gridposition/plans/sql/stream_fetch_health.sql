SELECT
    period_start,
    period_start + INTERVAL 6 HOURS AS period_end,
    count(*) AS replies,
    count(*) FILTER (http_status <> 200) AS bad_status,
    count(*) FILTER (http_status = 200 AND NOT usable) AS bad_body,
    count(*) FILTER (NOT usable) / count(*) AS failure_rate
FROM (
    SELECT *, date_trunc('hour', fetched_at) - to_hours(unnest(range(6))) AS period_start
    FROM replies
    WHERE feed = 'commitments'
)
GROUP BY period_start
