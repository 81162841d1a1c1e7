WITH shifted AS (
    SELECT *, round_even((received_at::DATE - trade_date) / 365.25, 0)::INT AS years_off
    FROM placed
)

SELECT
    feed,
    plant,
    trade_date,
    (trade_date + to_years(years_off))::DATE AS likely_date,
    count(*) AS row_count,
    coalesce(sum(kwh), 0) AS kwh
FROM shifted
WHERE years_off <> 0
GROUP BY ALL
