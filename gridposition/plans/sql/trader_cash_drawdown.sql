WITH results AS (
    SELECT
        trader_id,
        trade_date,
        sum(sum(net_kwh) * price / 1000000) OVER (
            PARTITION BY trader_id ORDER BY trade_date
        ) AS running
    FROM listings
    JOIN nets USING (plant)
    JOIN day_prices USING (trade_date)
    GROUP BY trader_id, trade_date, price
),

falls AS (
    SELECT
        *,
        greatest(0, max(running) OVER (PARTITION BY trader_id ORDER BY trade_date))
            - running AS fall
    FROM results
)

SELECT
    trader_id,
    count(*) AS day_count,
    arg_max(running, trade_date) AS total_mmcop,
    least(0, min(running)) AS lowest_mmcop,
    max(fall) AS max_drawdown_mmcop
FROM falls
GROUP BY ALL
