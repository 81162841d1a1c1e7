WITH running AS (
    SELECT
        plant,
        trade_date,
        received_at AS alert_at,
        sum(coalesce(sum(kwh), 0)) OVER (
            PARTITION BY plant, trade_date ORDER BY received_at
        ) AS committed_kwh
    FROM placed
    WHERE feed = 'commitments'
    GROUP BY plant, trade_date, received_at
)

SELECT *
FROM running
JOIN capacity_days USING (plant, trade_date)
WHERE committed_kwh - capacity_kwh > 0.001
QUALIFY alert_at = min(alert_at) OVER (PARTITION BY plant, trade_date)
