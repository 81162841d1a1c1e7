WITH queues AS (
    SELECT
        *,
        sum(abs(net_kwh)) OVER (
            PARTITION BY trade_date, net_kwh > 0 ORDER BY abs(net_kwh) DESC, plant
        ) AS upto
    FROM nets
    WHERE net_kwh <> 0
)

SELECT
    trade_date,
    s.plant AS seller,
    b.plant AS buyer,
    least(s.upto, b.upto) - greatest(s.upto - s.net_kwh, b.upto + b.net_kwh) AS kwh
FROM queues s
JOIN queues b USING (trade_date)
WHERE s.net_kwh > 0 AND b.net_kwh < 0 AND kwh > 0.001
