WITH balances AS (
    SELECT
        plant,
        trade_date,
        coalesce(capacity_kwh, 0) AS capacity_kwh,
        coalesce(commitment_kwh, 0) AS commitment_kwh
    FROM capacity_days
    FULL JOIN commitment_days USING (plant, trade_date)
),

market AS (
    SELECT trade_date, sum(capacity_kwh) AS supply, sum(commitment_kwh) AS demand
    FROM balances
    GROUP BY ALL
),

holdings AS (
    SELECT trader_id, trade_date, sum(capacity_kwh) AS capacity_kwh
    FROM balances
    JOIN listings USING (plant)
    GROUP BY ALL
)

SELECT
    trader_id,
    trade_date,
    capacity_kwh,
    CASE WHEN supply > 0 THEN capacity_kwh / supply END AS capacity_share,
    CASE WHEN demand > 0 THEN (supply - capacity_kwh) / demand END AS residual_supply_index,
    residual_supply_index < 1 AS is_pivotal
FROM holdings
JOIN market USING (trade_date)
