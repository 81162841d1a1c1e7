WITH marked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY plant, unit, ts ORDER BY received_at DESC, kwh DESC NULLS LAST
        ) = 1 AS kept
    FROM placed
    WHERE feed = 'capacity'
)

SELECT
    plant,
    trade_date,
    coalesce(sum(kwh) FILTER (kept), 0) AS capacity_kwh,
    count(*) FILTER (kept) AS readings,
    count(*) FILTER (NOT kept) AS replaced_rows,
    max(received_at) AS last_received_at
FROM marked
GROUP BY ALL
