WITH latest AS (
    SELECT *
    FROM attempts
    QUALIFY row_number() OVER (PARTITION BY trader_id ORDER BY sent_at DESC, attempt_id DESC) = 1
),

sizes AS (
    SELECT trader_id, count(*) AS report_rows
    FROM listings
    JOIN fleet USING (plant)
    GROUP BY ALL
)

SELECT
    trader_id,
    coalesce(report_rows, 0) AS report_rows,
    coalesce(outcome, 'not_authorised') AS outcome,
    upload_status,
    registered_at
FROM (SELECT DISTINCT trader_id FROM portfolios)
LEFT JOIN sizes USING (trader_id)
LEFT JOIN latest USING (trader_id)
