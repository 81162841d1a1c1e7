SELECT
    feed,
    CASE
        WHEN plant IS NULL THEN 'no_plant'
        WHEN plant NOT IN (FROM portfolio) THEN 'outside_portfolio'
        WHEN ts IS NULL THEN 'no_time'
        WHEN capacity_kwh IS NULL THEN 'no_capacity_day'
        ELSE 'reported'
    END AS fate,
    count(*) AS row_count,
    count(*) FILTER (kwh IS NULL) AS missing_rows,
    coalesce(sum(kwh), 0) AS kwh
FROM readings
LEFT JOIN capacity_days USING (plant, trade_date)
GROUP BY 1, 2
