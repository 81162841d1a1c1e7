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
        -energy / (next_hour - first_hour) AS kwh
    FROM periods
    UNION ALL
    SELECT plant, trade_date, hour(ts), kwh
    FROM placed
    WHERE feed = 'commitments'
),

short AS (
    SELECT plant, trade_date, clock, sum(kwh) AS excess
    FROM flows
    GROUP BY ALL
    HAVING sum(kwh) > 0.001
)

SELECT
    plant,
    trade_date,
    count(clock)::INT AS short_hours,
    coalesce(sum(excess), 0) AS shortfall_kwh,
    min(clock)::INT AS first_short_hour,
    net_kwh
FROM nets
LEFT JOIN short USING (plant, trade_date)
GROUP BY ALL
