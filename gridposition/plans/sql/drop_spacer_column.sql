SELECT * EXCLUDE (unnamed_0)
FROM capacity_readings
