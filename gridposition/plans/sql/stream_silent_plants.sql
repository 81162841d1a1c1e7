WITH arrivals AS (
    SELECT
        codigo AS plant,
        received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY codigo ORDER BY received_at) AS resumed_at,
        max(received_at) OVER () AS clock
    FROM capacity_readings
    GROUP BY codigo, received_at
)

SELECT
    plant,
    silent_from,
    resumed_at,
    (epoch_us(coalesce(resumed_at, clock)) - epoch_us(silent_from)) / 3600000000 AS silent_hours
FROM arrivals
WHERE plant IS NOT NULL AND silent_hours > 36
