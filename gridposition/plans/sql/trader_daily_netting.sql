SELECT
    trader_id,
    trade_date,
    count(*) AS plants,
    sum(greatest(net_kwh, 0)) AS surplus_kwh,
    sum(greatest(0 - net_kwh, 0)) AS deficit_kwh,
    least(surplus_kwh, deficit_kwh) AS offset_kwh,
    surplus_kwh - deficit_kwh AS net_kwh,
    (surplus_kwh - deficit_kwh) * price / 1000000 AS amount_mmcop,
    CASE WHEN amount_mmcop < 0 THEN 'Compra' WHEN amount_mmcop >= 0 THEN 'Vender' END AS operation
FROM listings
JOIN nets USING (plant)
LEFT JOIN day_prices USING (trade_date)
GROUP BY trader_id, trade_date, price
