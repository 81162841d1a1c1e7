WITH early AS (
    SELECT
        plant,
        trade_date,
        sum(coalesce(kwh, 0)) FILTER (feed = 'capacity' AND received_at < trade_date)
            - sum(coalesce(kwh, 0)) FILTER (
                feed = 'commitments' AND received_at < trade_date
            ) AS early_net_kwh,
        count(*) FILTER (received_at >= trade_date) AS late_rows
    FROM placed
    GROUP BY plant, trade_date
)

SELECT
    plant,
    trade_date,
    early_net_kwh,
    net_kwh AS final_net_kwh,
    late_rows,
    (early_net_kwh < 0) <> (net_kwh < 0) AS side_flipped
FROM nets
JOIN early USING (plant, trade_date)
WHERE early_net_kwh IS NULL OR abs(early_net_kwh - net_kwh) > 0.001
