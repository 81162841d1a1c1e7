SELECT
    plant,
    trade_date,
    net_kwh,
    price,
    operation,
    CASE
        WHEN net_kwh IS NULL THEN 'no_commitment'
        WHEN net_kwh = 0 THEN 'nothing_to_trade'
        WHEN net_kwh < 0 AND price IS NULL THEN 'unpriced_deficit'
        WHEN net_kwh < 0 AND price = 0 THEN 'zero_price_deficit'
        WHEN price < 0 THEN 'negative_price'
    END AS reason
FROM labelled
WHERE reason IS NOT NULL
