SELECT response_id, record_no, plant, unit, ts, quantity AS kwh
FROM records
WHERE feed = 'commitments' AND is_current
