WITH RECURSIVE days AS (
    SELECT
        plant,
        trade_date,
        net_kwh,
        greatest(capacity_kwh / 4, 0) AS room,
        row_number() OVER (PARTITION BY plant ORDER BY trade_date) AS step
    FROM nets
),

walk AS (
    SELECT *, net_kwh AS on_hand
    FROM days
    WHERE step = 1
    UNION ALL
    SELECT days.*, least(greatest(on_hand, 0), walk.room) + days.net_kwh
    FROM walk
    JOIN days ON days.plant = walk.plant AND days.step = walk.step + 1
)

SELECT
    plant,
    trade_date,
    net_kwh,
    least(greatest(on_hand, 0), room) AS stored_kwh,
    greatest(0 - on_hand, 0) AS buy_kwh,
    greatest(on_hand - room, 0) AS sell_kwh
FROM walk
