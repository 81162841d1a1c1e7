WITH days AS (
    SELECT plant, unit, trade_date, max(abs(kwh)) = 0 AS is_out
    FROM placed
    WHERE feed = 'capacity' AND kwh IS NOT NULL
    GROUP BY ALL
),

runs AS (
    SELECT
        *,
        trade_date
            - row_number() OVER (PARTITION BY plant, unit, is_out ORDER BY trade_date)::INT AS run
    FROM days
),

lengths AS (
    SELECT *, count(*) OVER (PARTITION BY plant, unit, is_out, run) AS run_days
    FROM runs
)

SELECT
    plant,
    unit,
    count(*) AS known_days,
    count(*) FILTER (is_out) AS outage_days,
    count(DISTINCT run) FILTER (is_out) AS outages,
    coalesce(max(run_days) FILTER (is_out), 0)::INT AS longest_outage_days,
    avg((NOT is_out)::INT) AS availability
FROM lengths
GROUP BY ALL
