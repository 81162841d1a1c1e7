WITH listed AS (
    SELECT *
    FROM listings
    JOIN nets USING (plant)
),

days AS (
    SELECT a.trader_id, a.plant, a.trade_date, a.net_kwh AS own, round(sum(b.net_kwh), 3) AS rest
    FROM listed a
    JOIN listed b
        ON a.trader_id = b.trader_id AND a.trade_date = b.trade_date AND a.plant <> b.plant
    GROUP BY ALL
)

SELECT
    trader_id,
    plant,
    count(*) AS common_days,
    CASE WHEN min(own) < max(own) AND min(rest) < max(rest) THEN corr(own, rest) END AS correlation,
    count(*) FILTER (own < 0 AND rest < 0) AS both_short_days,
    count(*) FILTER (own * rest < 0) AS offset_days
FROM days
GROUP BY trader_id, plant
HAVING count(*) >= 14
