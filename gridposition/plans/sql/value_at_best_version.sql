WITH best AS (
    SELECT *, list_position(['TXR', 'TXF', 'TX2', 'TX1'], price_version) AS preference
    FROM version_prices
    WHERE preference > 0
    QUALIFY preference = min(preference) OVER (PARTITION BY trade_date)
)

SELECT
    plant,
    trade_date,
    net_kwh,
    price_version,
    price,
    net_kwh * price / 1000000 AS amount_mmcop,
    CASE WHEN amount_mmcop < 0 THEN 'Compra' WHEN amount_mmcop >= 0 THEN 'Vender' END AS operation
FROM nets
LEFT JOIN best USING (trade_date)
