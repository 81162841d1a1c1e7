SELECT
    attempt_id,
    trader_id,
    report_date,
    outcome,
    upload_status,
    registered_at,
    outcome = 'accepted'
        AND row_number() OVER (
            PARTITION BY trader_id, report_date, outcome ORDER BY sent_at, attempt_id
        ) > 1 AS is_repeat
FROM attempts
