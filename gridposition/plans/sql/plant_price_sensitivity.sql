SELECT
    plant,
    count(*) AS day_count,
    avg(net_kwh) AS mean_net_kwh,
    CASE
        WHEN min(price) = max(price) THEN NULL
        WHEN min(net_kwh) = max(net_kwh) THEN 0
        ELSE regr_slope(net_kwh, price)
    END AS slope,
    CASE
        WHEN min(price) < max(price) AND min(net_kwh) < max(net_kwh) THEN corr(net_kwh, price)
    END AS correlation
FROM nets
JOIN day_prices USING (trade_date)
GROUP BY plant
HAVING count(*) >= 14
