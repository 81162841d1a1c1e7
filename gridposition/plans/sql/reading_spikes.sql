SELECT feed, plant, unit, ts, kwh, median(kwh) OVER (PARTITION BY feed, plant, unit) AS median_kwh
FROM placed
WHERE kwh > 0
QUALIFY kwh > 20 * median_kwh
