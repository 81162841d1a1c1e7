SELECT ts, price_variable, price_version, price, received_at
FROM spot
