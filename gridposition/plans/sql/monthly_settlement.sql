WITH days AS (
    SELECT
        *,
        date_trunc('month', trade_date)::DATE AS trade_month,
        net_kwh * price / 1000000 AS amount
    FROM listings
    JOIN nets USING (plant)
    LEFT JOIN day_prices USING (trade_date)
)

SELECT
    trader_id,
    CASE grouping(trade_month, plant)
        WHEN 0 THEN 'plant'
        WHEN 1 THEN 'month'
        ELSE 'trader'
    END AS grain,
    trade_month,
    plant,
    count(*) AS plant_days,
    count(*) FILTER (price IS NULL) AS unpriced_days,
    sum(greatest(net_kwh, 0)) AS sold_kwh,
    sum(greatest(0 - net_kwh, 0)) AS bought_kwh,
    sum(greatest(amount, 0)) AS income_mmcop,
    sum(greatest(0 - amount, 0)) AS cost_mmcop
FROM days
GROUP BY trader_id, ROLLUP (trade_month, plant)
