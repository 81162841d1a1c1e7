SELECT
    row_number() OVER (
        ORDER BY plant, trade_date, price NULLS FIRST, amount_mmcop NULLS FIRST, operation
    )::INT AS row_no,
    *
FROM fleet
SEMI JOIN portfolio USING (plant)
QUALIFY row_no <= 5
