WITH marked AS (
    SELECT
        *,
        coalesce(kwh, 0) AS energy,
        row_number() OVER (
            PARTITION BY feed, plant, unit, ts ORDER BY received_at DESC, kwh DESC NULLS LAST
        ) = 1 AS kept
    FROM placed
),

days AS (
    SELECT
        plant,
        trade_date,
        sum(energy) FILTER (kept AND feed = 'capacity') AS capacity_kwh,
        sum(energy) FILTER (kept AND feed = 'commitments') AS commitment_kwh,
        count(*) FILTER (NOT kept) AS superseded_rows
    FROM marked
    GROUP BY ALL
)

SELECT
    plant,
    trade_date,
    days.capacity_kwh,
    days.commitment_kwh,
    days.capacity_kwh - days.commitment_kwh AS net_kwh,
    positions.net_kwh AS plain_net_kwh,
    superseded_rows
FROM days
JOIN positions USING (plant, trade_date)
