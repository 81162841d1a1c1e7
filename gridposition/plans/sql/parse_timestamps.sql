SELECT feed, plant, unit, time_text, ts
FROM readings
