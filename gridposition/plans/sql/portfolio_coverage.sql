SELECT
    plant,
    count(DISTINCT trader_id) AS traders,
    count(DISTINCT trade_date) AS capacity_days,
    max(trade_date) AS last_capacity_date,
    CASE
        WHEN traders = 0 THEN 'unassigned'
        WHEN last_capacity_date IS NULL THEN 'silent'
        WHEN traders > 1 THEN 'shared'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT plant, trade_date
    FROM readings
    WHERE feed = 'capacity'
    UNION ALL BY NAME
    FROM listings
)
WHERE plant IS NOT NULL
GROUP BY plant
