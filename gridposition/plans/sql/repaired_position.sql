WITH repaired AS (
    SELECT
        feed,
        unit,
        kwh,
        received_at,
        translate(
            trim(plant, ' ' || chr(9) || chr(160)),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS plant,
        ts + to_years(round_even((received_at::DATE - trade_date) / 365.25, 0)::INT) AS ts
    FROM placed
),

latest AS (
    SELECT feed, plant, ts::DATE AS trade_date, coalesce(kwh, 0) AS energy
    FROM repaired
    QUALIFY row_number() OVER (
        PARTITION BY feed, plant, unit, ts ORDER BY received_at DESC, kwh DESC NULLS LAST
    ) = 1
),

repaired_nets AS (
    SELECT
        plant,
        trade_date,
        sum(energy) FILTER (feed = 'capacity')
            - sum(energy) FILTER (feed = 'commitments') AS repaired_net_kwh
    FROM latest
    GROUP BY ALL
    HAVING repaired_net_kwh IS NOT NULL
)

SELECT
    plant,
    trade_date,
    net_kwh AS reported_net_kwh,
    repaired_net_kwh,
    (net_kwh < 0) <> (repaired_net_kwh < 0) AS side_flipped
FROM nets
FULL JOIN repaired_nets USING (plant, trade_date)
WHERE coalesce(abs(net_kwh - repaired_net_kwh) > 0.001, true)
