SELECT
    a.plant,
    a.trade_date,
    a.net_kwh,
    sum(b.net_kwh) FILTER (a.trade_date - b.trade_date < 7) AS net_7d_kwh,
    (count(*) FILTER (a.trade_date - b.trade_date < 7))::INT AS days_7d,
    sum(b.net_kwh) FILTER (a.trade_date - b.trade_date < 28) AS net_28d_kwh,
    (count(*) FILTER (a.trade_date - b.trade_date < 28))::INT AS days_28d,
    sum(b.net_kwh) FILTER (b.trade_date >= date_trunc('month', a.trade_date)) AS month_to_date_kwh
FROM nets a
JOIN nets b ON a.plant = b.plant AND b.trade_date <= a.trade_date
GROUP BY 1, 2, 3
