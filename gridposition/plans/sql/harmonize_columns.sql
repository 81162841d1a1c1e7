SELECT feed, code AS plant, detail AS unit, time_text, raw_value AS kwh, received_at
FROM landed
WHERE feed <> 'prices'
