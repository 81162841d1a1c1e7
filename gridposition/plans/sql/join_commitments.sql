SELECT * EXCLUDE (net_kwh)
FROM positions
