WITH requests AS (
    SELECT
        feed,
        request_id,
        NOT bool_or(usable) AS failed,
        generate_series(min(window_start), max(window_end), INTERVAL 1 DAY) AS days,
        count(*) FILTER (http_status <> 200) AS bad_status,
        count(*) FILTER (http_status = 200 AND NOT usable) AS bad_body
    FROM replies
    GROUP BY feed, request_id
)

SELECT
    feed,
    covered::DATE AS trade_date,
    count(*) AS requests,
    count(*) FILTER (failed) AS failed_requests,
    sum(bad_status)::BIGINT AS bad_status_replies,
    sum(bad_body)::BIGINT AS bad_body_replies,
    NOT bool_or(failed) AS complete
FROM (SELECT *, unnest(days) AS covered FROM requests)
GROUP BY ALL
