SELECT
    feed,
    received_at::DATE AS arrival_date,
    count(*) AS row_count,
    count(*) FILTER (coalesce(plant, '') = '') AS no_plant,
    count(*) FILTER (ts IS NULL) AS no_time,
    count(*) FILTER (kwh IS NULL) AS no_kwh,
    count(*) FILTER (kwh < 0) AS negative_kwh,
    count(*) FILTER (trade_date < received_at::DATE) AS late_rows,
    count(*) - count(DISTINCT (plant, unit, time_text, kwh, received_at)) AS repeated_rows
FROM readings
GROUP BY ALL
