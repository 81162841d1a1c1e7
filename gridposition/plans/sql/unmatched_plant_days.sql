SELECT
    plant,
    trade_date,
    CASE min(feed) WHEN 'capacity' THEN 'commitments' ELSE 'capacity' END AS missing_feed,
    count(*) AS row_count,
    coalesce(sum(kwh), 0) AS kwh
FROM placed
GROUP BY plant, trade_date
HAVING min(feed) = max(feed)
