WITH versions AS (
    SELECT
        trade_date,
        max(price) FILTER (price_version = 'TX1') AS tx1,
        max(price) FILTER (price_version = 'TX2') AS tx2,
        max(price) FILTER (price_version = 'TXR') AS txr,
        max(price) FILTER (price_version = 'TXF') AS txf
    FROM version_prices
    GROUP BY ALL
)

SELECT
    plant,
    date_trunc('month', trade_date)::DATE AS trade_month,
    count(*) AS day_count,
    sum(net_kwh * tx1 / 1000000) AS tx1_mmcop,
    sum(net_kwh * tx2 / 1000000) AS tx2_mmcop,
    sum(net_kwh * txr / 1000000) AS txr_mmcop,
    sum(net_kwh * txf / 1000000) AS txf_mmcop,
    sum(net_kwh * (txf - txr) / 1000000) AS adjustment_mmcop
FROM nets
JOIN versions USING (trade_date)
WHERE tx1 + tx2 + txr + txf IS NOT NULL
GROUP BY ALL
