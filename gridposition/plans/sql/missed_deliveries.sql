WITH owed AS (
    SELECT trader_id, trade_date AS report_date, count(*) AS plants
    FROM listings
    JOIN capacity_days USING (plant)
    WHERE trade_date BETWEEN (
        SELECT min(report_date)
        FROM attempts
    ) AND (SELECT max(report_date) FROM attempts)
    GROUP BY ALL
)

SELECT trader_id, report_date, plants, count(attempt_id) AS attempts, max(sent_at) AS last_sent_at
FROM owed
LEFT JOIN attempts USING (trader_id, report_date)
GROUP BY trader_id, report_date, plants
HAVING count(*) FILTER (outcome = 'accepted') = 0
