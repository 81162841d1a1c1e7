SELECT
    feed,
    code,
    time_text,
    quantity,
    received_at,
    concat_ws(
        ',',
        CASE WHEN coalesce(code, '') = '' THEN 'no_code' END,
        CASE WHEN feed = 'prices' AND coalesce(detail, '') = '' THEN 'no_version' END,
        CASE WHEN coalesce(time_text, '') = '' THEN 'no_time' WHEN ts IS NULL THEN 'bad_time' END,
        CASE WHEN quantity IS NULL THEN 'no_value' END,
        CASE WHEN feed <> 'prices' AND quantity < 0 THEN 'negative_kwh' END
    ) AS reasons
FROM typed
WHERE reasons <> ''
