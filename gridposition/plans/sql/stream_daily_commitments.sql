SELECT
    plant,
    trade_date,
    coalesce(sum(kwh) FILTER (on_time), 0) AS commitment_kwh,
    count(*) FILTER (on_time) AS row_count,
    coalesce(sum(kwh) FILTER (NOT on_time), 0) AS late_kwh,
    count(*) FILTER (NOT on_time) AS late_rows
FROM (
    SELECT *, received_at < trade_date + INTERVAL 48 HOURS AS on_time
    FROM placed
    WHERE feed = 'commitments'
)
GROUP BY ALL
