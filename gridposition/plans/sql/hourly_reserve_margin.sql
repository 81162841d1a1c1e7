WITH periods AS (
    SELECT
        plant,
        trade_date,
        hour(ts) AS first_hour,
        coalesce(sum(kwh), 0) AS energy,
        lead(hour(ts), 1, 24) OVER (
            PARTITION BY plant, unit, trade_date ORDER BY hour(ts)
        ) AS next_hour
    FROM placed
    WHERE feed = 'capacity'
    GROUP BY plant, unit, trade_date, hour(ts)
),

flows AS (
    SELECT
        plant,
        trade_date,
        unnest(range(first_hour, next_hour)) AS clock,
        energy / (next_hour - first_hour) AS available,
        0 AS needed
    FROM periods
    UNION ALL
    SELECT plant, trade_date, hour(ts), 0, kwh
    FROM placed
    WHERE feed = 'commitments'
    UNION ALL
    SELECT plant, trade_date, unnest(range(24)), 0, 0
    FROM (SELECT DISTINCT plant, trade_date FROM placed)
),

plant_hours AS (
    SELECT
        trade_date,
        clock,
        sum(available) AS available,
        sum(needed) AS needed,
        any_value(capacity_kwh) IS NULL AS undeclared,
        any_value(net_kwh) IS NOT NULL AND sum(needed) - sum(available) > 0.001 AS is_short
    FROM flows
    LEFT JOIN positions USING (plant, trade_date)
    GROUP BY plant, trade_date, clock
)

SELECT
    trade_date,
    clock::INT AS hour,
    sum(available) AS capacity_kwh,
    sum(needed) AS commitment_kwh,
    coalesce(sum(needed) FILTER (undeclared), 0) AS unknown_capacity_kwh,
    CASE WHEN sum(needed) > 0 THEN sum(available) / sum(needed) - 1 END AS reserve_margin,
    count(*) FILTER (is_short) AS short_plants,
    coalesce(sum(needed - available) FILTER (is_short), 0) AS shortfall_kwh
FROM plant_hours
GROUP BY trade_date, clock
