WITH old AS (
    SELECT *
    FROM prices
    WHERE ts IS NOT NULL AND price_variable IS NOT NULL AND price_version IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ts, price_variable, price_version
        ORDER BY received_at DESC, price DESC NULLS LAST
    ) = 1
),

new AS (
    SELECT *
    FROM records
    WHERE feed = 'prices'
        AND is_current
        AND ts IS NOT NULL
        AND price_variable IS NOT NULL
        AND price_version IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ts, price_variable, price_version
        ORDER BY fetched_at DESC, quantity DESC NULLS LAST
    ) = 1
)

SELECT
    ts,
    price_variable,
    price_version,
    CASE WHEN new.ts IS NULL THEN old.price ELSE new.quantity END AS price,
    old.price AS stored_price,
    CASE
        WHEN old.ts IS NULL THEN 'inserted'
        WHEN new.ts IS NULL THEN 'kept'
        WHEN old.price IS NOT DISTINCT FROM new.quantity THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM old
FULL JOIN new USING (ts, price_variable, price_version)
