WITH RECURSIVE reach AS (
    SELECT DISTINCT trader_id, trader_id AS other
    FROM portfolios
    UNION
    SELECT reach.trader_id, b.trader_id
    FROM reach
    JOIN listings a ON a.trader_id = other
    JOIN listings b USING (plant)
),

members AS (
    SELECT trader_id, min(other) AS group_id, count(*) AS group_traders
    FROM reach
    GROUP BY ALL
),

holdings AS (
    SELECT group_id, count(DISTINCT plant) AS plants, sum(commitment_kwh) AS kwh
    FROM (SELECT DISTINCT group_id, plant FROM members JOIN listings USING (trader_id))
    LEFT JOIN commitment_days USING (plant)
    GROUP BY ALL
)

SELECT members.*, coalesce(plants, 0) AS group_plants, coalesce(kwh, 0) AS group_commitment_kwh
FROM members
LEFT JOIN holdings USING (group_id)
