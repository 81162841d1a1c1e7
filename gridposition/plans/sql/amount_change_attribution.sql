WITH priced AS (
    SELECT *
    FROM nets
    JOIN day_prices USING (trade_date)
)

SELECT
    a.plant,
    a.trade_date,
    a.net_kwh * a.price / 1000000 AS amount_mmcop,
    b.net_kwh * b.price / 1000000 AS previous_mmcop,
    (a.net_kwh - b.net_kwh) * b.price / 1000000 AS volume_effect_mmcop,
    a.net_kwh * (a.price - b.price) / 1000000 AS price_effect_mmcop
FROM priced a
JOIN priced b ON a.plant = b.plant AND a.trade_date = b.trade_date + 1
