WITH days AS (
    SELECT trade_date, count(*) AS plants
    FROM capacity_days
    GROUP BY ALL
)

SELECT
    trade_date,
    plants,
    count(*) FILTER (ts = trade_date) AS midnight_rows,
    count(DISTINCT price) FILTER (ts = trade_date) AS distinct_prices,
    count(*) FILTER (ts <> trade_date) AS off_midnight_rows,
    CASE
        WHEN midnight_rows = 0 THEN 'absent'
        WHEN distinct_prices = 0 THEN 'no_value'
        WHEN distinct_prices > 1 THEN 'conflicting'
        WHEN midnight_rows > 1 THEN 'repeated'
        ELSE 'ok'
    END AS verdict,
    plants * greatest(1, midnight_rows) AS report_rows
FROM days
LEFT JOIN spot USING (trade_date)
GROUP BY trade_date, plants
