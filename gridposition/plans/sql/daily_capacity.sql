SELECT *
FROM capacity_days
