WITH arrivals AS (
    SELECT plant, unit, ts, received_at, max(kwh) AS kwh
    FROM placed
    WHERE feed = 'commitments'
    GROUP BY ALL
),

changes AS (
    SELECT *
    FROM arrivals
    WINDOW slot AS (PARTITION BY plant, unit, ts ORDER BY received_at)
    QUALIFY row_number() OVER slot = 1 OR kwh IS DISTINCT FROM lag(kwh) OVER slot
)

SELECT
    plant,
    unit,
    ts,
    (row_number() OVER versions)::INT AS version_no,
    kwh,
    received_at AS valid_from,
    lead(received_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY plant, unit, ts ORDER BY received_at)
