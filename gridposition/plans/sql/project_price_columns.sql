SELECT ts, price
FROM spot
