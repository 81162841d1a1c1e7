WITH numbered AS (
    SELECT *, row_number() OVER (request ORDER BY fetched_at, response_id)::INT AS attempts
    FROM replies
    WINDOW request AS (PARTITION BY feed, request_id)
    QUALIFY bool_or(
        window_start <= least(window_end, DATE '2024-07-20') AND window_end >= DATE '2024-07-09'
    ) OVER request
)

SELECT
    feed,
    request_id,
    attempts,
    response_id,
    window_start,
    window_end,
    http_status,
    usable,
    sha256(body) AS body_sha256
FROM numbered
WINDOW request AS (PARTITION BY feed, request_id)
QUALIFY attempts = coalesce(min(attempts) FILTER (usable) OVER request, max(attempts) OVER request)
