WITH exposures AS (
    SELECT trader_id, trade_date, sum(net_kwh) AS net_kwh
    FROM listings
    JOIN nets USING (plant)
    GROUP BY ALL
),

price_moves AS (
    SELECT a.trade_date AS move_date, a.price - b.price AS change
    FROM day_prices a
    JOIN day_prices b ON a.trade_date = b.trade_date + 1
),

scenarios AS (
    SELECT
        trader_id,
        trade_date,
        net_kwh,
        count(change)::INT AS moves,
        list_sort(list(-net_kwh * change / 1000000) FILTER (change IS NOT NULL)) AS losses
    FROM exposures
    LEFT JOIN price_moves ON move_date BETWEEN trade_date - 365 AND trade_date - 1
    GROUP BY trader_id, trade_date, net_kwh
)

SELECT
    trader_id,
    trade_date,
    net_kwh,
    moves,
    losses[(95 * moves + 99) // 100] + 0.0 AS var_mmcop,
    list_avg(losses[(95 * moves + 99) // 100:]) AS tail_loss_mmcop
FROM scenarios
