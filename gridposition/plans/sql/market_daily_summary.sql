WITH shares AS (
    SELECT *, net_kwh / sum(net_kwh) FILTER (net_kwh > 0) OVER (PARTITION BY trade_date) AS part
    FROM nets
)

SELECT
    trade_date,
    count(*) FILTER (net_kwh > 0) AS sellers,
    count(*) FILTER (net_kwh < 0) AS buyers,
    count(*) FILTER (net_kwh = 0) AS even_plants,
    sum(greatest(net_kwh, 0)) AS surplus_kwh,
    sum(greatest(0 - net_kwh, 0)) AS deficit_kwh,
    median(net_kwh) AS median_net_kwh,
    sum(part * part) FILTER (net_kwh > 0) AS seller_concentration
FROM shares
GROUP BY ALL
