WITH days AS (
    SELECT *, trade_date - row_number() OVER (PARTITION BY plant ORDER BY trade_date)::INT AS run
    FROM nets
    LEFT JOIN day_prices USING (trade_date)
    WHERE net_kwh < 0
)

SELECT
    plant,
    min(trade_date) AS start_date,
    max(trade_date) AS end_date,
    count(*)::INT AS day_count,
    sum(-net_kwh) AS deficit_kwh,
    coalesce(sum(-net_kwh * price / 1000000), 0) AS cost_mmcop,
    (count(*) - count(price))::INT AS unpriced_days,
    first(trade_date ORDER BY net_kwh, trade_date) AS worst_date
FROM days
GROUP BY plant, run
