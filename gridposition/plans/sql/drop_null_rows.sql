WITH complete AS (
    SELECT
        plant,
        trade_date,
        sum(kwh) FILTER (feed = 'capacity') AS capacity_kwh,
        sum(kwh) FILTER (feed = 'commitments') AS commitment_kwh,
        capacity_kwh - commitment_kwh AS net_kwh
    FROM placed
    GROUP BY plant, trade_date
    HAVING net_kwh IS NOT NULL
),

valued AS (
    SELECT
        complete.*,
        price,
        net_kwh * price / 1000000 AS amount_mmcop,
        CASE
            WHEN amount_mmcop < 0 THEN 'Compra'
            WHEN amount_mmcop >= 0 THEN 'Vender'
        END AS operation
    FROM complete
    LEFT JOIN spot ON spot.ts = complete.trade_date::TIMESTAMP AND price IS NOT NULL
)

SELECT * REPLACE (
    round_even(price * 100, 0) / 100 + 0.0 AS price,
    round_even(amount_mmcop * 100, 0) / 100 + 0.0 AS amount_mmcop
)
FROM valued
