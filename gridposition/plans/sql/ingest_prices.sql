SELECT response_id, record_no, ts, price_variable, price_version, quantity AS price
FROM records
WHERE feed = 'prices' AND is_current
