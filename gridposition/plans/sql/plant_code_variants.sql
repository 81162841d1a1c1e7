WITH spellings AS (
    SELECT
        feed,
        plant AS raw_code,
        count(*) AS row_count,
        coalesce(sum(kwh), 0) AS kwh,
        count(DISTINCT trade_date) AS day_count
    FROM readings
    WHERE plant IS NOT NULL
    GROUP BY ALL
),

cleaned AS (
    SELECT
        *,
        translate(
            trim(raw_code, ' ' || chr(9) || chr(160)),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS plant
    FROM spellings
)

SELECT
    feed,
    raw_code,
    plant,
    plant IN (SELECT raw_code FROM spellings) AS known_plant,
    row_count,
    kwh,
    day_count
FROM cleaned
WHERE raw_code <> plant
