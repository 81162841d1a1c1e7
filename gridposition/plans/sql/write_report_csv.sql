-- DuckDB prints doubles between 0.0001 and 1e16 as the CSV does.
SELECT
    0::BIGINT AS line_no,
    'CodigoPlanta,Fecha,Capacidad (Kwh),Compromiso (Kwh),Consolidado (Kwh),'
        || 'Valor,Compromisos_MMCOP,Operación' AS csv_line
UNION ALL
SELECT
    row_number() OVER (
        ORDER BY plant, trade_date, price NULLS FIRST, amount_mmcop NULLS FIRST, operation
    ),
    concat(
        CASE
            WHEN regexp_matches(plant, '[,"\r\n]') THEN '"' || replace(plant, '"', '""') || '"'
            ELSE plant
        END,
        ',',
        trade_date,
        ',',
        capacity_kwh,
        ',',
        commitment_kwh,
        ',',
        net_kwh,
        ',',
        price,
        ',',
        amount_mmcop,
        ',',
        operation
    )
FROM fleet
