SELECT *, trade_date::TIMESTAMP AS ts
FROM positions
