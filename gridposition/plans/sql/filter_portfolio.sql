SELECT feed, plant, unit, ts, trade_date, kwh
FROM readings
SEMI JOIN portfolio USING (plant)
