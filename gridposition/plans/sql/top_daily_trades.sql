WITH trades AS (
    SELECT
        *,
        net_kwh * price / 1000000 AS amount_mmcop,
        CASE WHEN amount_mmcop < 0 THEN 'Compra' ELSE 'Vender' END AS operation
    FROM nets
    JOIN day_prices USING (trade_date)
    WHERE amount_mmcop <> 0
)

SELECT
    trade_date,
    operation,
    row_number() OVER (side ORDER BY abs(net_kwh) DESC, plant)::INT AS place,
    plant,
    net_kwh,
    amount_mmcop,
    amount_mmcop / sum(amount_mmcop) OVER side AS amount_share
FROM trades
WINDOW side AS (PARTITION BY trade_date, operation)
QUALIFY place <= 10
