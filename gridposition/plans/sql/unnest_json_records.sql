SELECT response_id, record_no, plant, unit, time_text, quantity AS kwh
FROM records
WHERE feed = 'commitments'
