SELECT
    plant,
    nets.trade_date,
    net_kwh,
    p.trade_date AS price_date,
    price,
    (nets.trade_date - p.trade_date)::INT AS price_age_days,
    net_kwh * price / 1000000 AS amount_mmcop
FROM nets
ASOF LEFT JOIN day_prices p ON nets.trade_date >= p.trade_date
