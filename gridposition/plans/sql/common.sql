-- Named subqueries that the other statements in this folder share.
WITH landed AS (
    SELECT
        'capacity' AS feed,
        codigo AS code,
        unidad AS detail,
        fecha AS time_text,
        capacidad_kwh AS raw_value,
        received_at
    FROM capacity_readings
    UNION ALL
    SELECT 'commitments', codigo_planta, unidad, fecha_hora, valor, received_at
    FROM commitments
    UNION ALL
    SELECT 'prices', codigo_variable, version, fecha, valor, received_at
    FROM spot_prices
),

typed AS (
    SELECT
        *,
        CASE WHEN NOT isnan(raw_value) THEN raw_value END AS quantity,
        CASE
            WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
                AND time_text >= '0001'
                THEN try_cast(time_text AS TIMESTAMP)
        END AS ts,
        ts::DATE AS trade_date
    FROM landed
),

readings AS (
    SELECT
        feed,
        code AS plant,
        detail AS unit,
        time_text,
        ts,
        trade_date,
        quantity AS kwh,
        received_at
    FROM typed
    WHERE feed <> 'prices'
),

placed AS (
    SELECT *
    FROM readings
    WHERE plant IS NOT NULL AND ts IS NOT NULL
),

prices AS (
    SELECT
        code AS price_variable,
        detail AS price_version,
        ts,
        trade_date,
        quantity AS price,
        received_at
    FROM typed
    WHERE feed = 'prices'
),

spot AS (
    SELECT *
    FROM prices
    WHERE price_variable = 'PPBOGReal' AND price_version = 'TXR'
),

version_prices AS (
    SELECT trade_date, price_version, price
    FROM prices
    WHERE price_variable = 'PPBOGReal' AND ts = trade_date AND price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trade_date, price_version ORDER BY received_at DESC, price DESC
    ) = 1
),

day_prices AS (
    SELECT trade_date, price
    FROM version_prices
    WHERE price_version = 'TXR'
),

capacity_days AS (
    SELECT plant, trade_date, coalesce(sum(kwh), 0) AS capacity_kwh
    FROM placed
    WHERE feed = 'capacity'
    GROUP BY ALL
),

commitment_days AS (
    SELECT plant, trade_date, coalesce(sum(kwh), 0) AS commitment_kwh
    FROM placed
    WHERE feed = 'commitments'
    GROUP BY ALL
),

positions AS (
    SELECT *, capacity_kwh - commitment_kwh AS net_kwh
    FROM capacity_days
    LEFT JOIN commitment_days USING (plant, trade_date)
),

nets AS (
    SELECT *
    FROM positions
    WHERE net_kwh IS NOT NULL
),

labelled AS (
    SELECT
        positions.*,
        price,
        net_kwh * price / 1000000 AS amount_mmcop,
        CASE WHEN amount_mmcop < 0 THEN 'Compra' ELSE 'Vender' END AS operation
    FROM positions
    LEFT JOIN spot ON spot.ts = positions.trade_date::TIMESTAMP
),

fleet AS (
    SELECT * REPLACE (
        round_even(price * 100, 0) / 100 + 0.0 AS price,
        round_even(amount_mmcop * 100, 0) / 100 + 0.0 AS amount_mmcop
    )
    FROM labelled
),

portfolio AS (
    SELECT unnest(['ZPA2', 'ZPA3', 'ZPA4', 'ZPA5', 'GVIO', 'QUI1', 'CHVR']) AS plant
),

listings AS (
    SELECT DISTINCT trader_id, codigo_planta AS plant
    FROM portfolios
    WHERE codigo_planta IS NOT NULL
),

replies AS (
    SELECT
        *,
        http_status = 200
            AND coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS usable
    FROM (
        SELECT 'commitments' AS feed, *
        FROM commitment_responses
        UNION ALL BY NAME
        SELECT 'prices' AS feed, *
        FROM price_responses
    )
),

raw_records AS (
    SELECT
        feed,
        response_id,
        fetched_at,
        is_current,
        generate_subscripts(items, 1)::INT AS record_no,
        unnest(items) AS item
    FROM (
        SELECT
            *,
            json_extract(try_cast(body AS JSON), '$.result.records[*]') AS items,
            row_number() OVER (
                PARTITION BY feed, request_id ORDER BY fetched_at DESC, response_id DESC
            ) = 1 AS is_current
        FROM replies
        WHERE usable
    )
),

records AS (
    SELECT
        *,
        item ->> 'CodigoPlanta' AS plant,
        item ->> 'Unidad' AS unit,
        item ->> 'CodigoVariable' AS price_variable,
        item ->> 'Version' AS price_version,
        CASE feed
            WHEN 'prices' THEN coalesce(item ->> 'Fecha', item ->> 'fecha')
            ELSE item ->> 'FechaHora'
        END AS time_text,
        CASE
            WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
                AND time_text >= '0001'
                THEN try_cast(time_text AS TIMESTAMP)
        END AS ts,
        -- The last value of a repeated member; the arrow operators would take the first.
        json_extract(item, '$.*')[-list_position(list_reverse(json_keys(item)), 'Valor')] AS valor,
        CASE
            WHEN json_type(valor) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                OR (valor ->> '$') SIMILAR TO '-?\d+(\.\d+)?'
                THEN try_cast(valor ->> '$' AS DOUBLE)
        END AS quantity
    FROM raw_records
),

attempts AS (
    SELECT
        attempt_id,
        trader_id,
        report_date,
        sent_at,
        (try_cast(auth_body AS JSON) ->> '$.data.access_token') IS NOT NULL
            AND (try_cast(auth_body AS JSON) ->> '$.data.account_id') IS NOT NULL AS logged_in,
        CASE WHEN logged_in THEN try_cast(upload_body AS JSON) ->> '_status' END AS upload_status,
        CASE WHEN logged_in THEN try_cast(upload_body AS JSON) ->> '_datetime' END AS time_text,
        CASE
            WHEN time_text SIMILAR TO '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
                AND time_text >= '0001'
                THEN try_cast(time_text AS TIMESTAMP)
        END AS registered_at,
        CASE
            WHEN NOT logged_in THEN 'not_authorised'
            WHEN upload_status IS NULL THEN 'unknown'
            WHEN upload_status = 'success' THEN 'accepted'
            ELSE 'rejected'
        END AS outcome
    FROM delivery_replies
)
