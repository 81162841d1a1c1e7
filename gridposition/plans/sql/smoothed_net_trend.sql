WITH RECURSIVE days AS (
    SELECT
        plant,
        trade_date,
        net_kwh,
        row_number() OVER (PARTITION BY plant ORDER BY trade_date) AS step
    FROM nets
),

walk AS (
    SELECT *, net_kwh AS smoothed, 0::DOUBLE AS trend
    FROM days
    WHERE step = 1
    UNION ALL
    SELECT
        days.*,
        0.3 * days.net_kwh + 0.7 * (smoothed + trend) AS next_level,
        0.1 * (next_level - smoothed) + 0.9 * trend
    FROM walk
    JOIN days ON days.plant = walk.plant AND days.step = walk.step + 1
)

SELECT
    plant,
    step AS day_count,
    trade_date AS last_date,
    CASE WHEN abs(smoothed) < 0.001 THEN 0 ELSE smoothed END AS level_kwh,
    CASE WHEN abs(trend) < 0.001 THEN 0 ELSE trend END AS trend_kwh
FROM walk
QUALIFY step = max(step) OVER (PARTITION BY plant)
