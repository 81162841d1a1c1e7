WITH days AS (
    SELECT
        plant,
        unit,
        trade_date,
        trade_date - row_number() OVER (PARTITION BY plant, unit ORDER BY trade_date)::INT AS run
    FROM placed
    WHERE feed = 'capacity'
    GROUP BY plant, unit, trade_date
    HAVING max(abs(kwh)) = 0
),

outages AS (
    SELECT
        plant,
        unit,
        min(trade_date) AS start_date,
        max(trade_date) AS end_date,
        count(*)::INT AS day_count
    FROM days
    GROUP BY plant, unit, run
)

SELECT o.*, coalesce(sum(kwh), 0) AS committed_kwh
FROM outages o
LEFT JOIN placed c
    ON feed = 'commitments'
        AND c.plant = o.plant
        AND c.unit IS NOT DISTINCT FROM o.unit
        AND trade_date BETWEEN start_date AND end_date
GROUP BY ALL
