WITH old AS (
    SELECT *
    FROM placed
    WHERE feed = 'commitments'
    QUALIFY row_number() OVER (
        PARTITION BY plant, unit, ts ORDER BY received_at DESC, kwh DESC NULLS LAST
    ) = 1
),

new AS (
    SELECT *
    FROM records
    WHERE feed = 'commitments' AND is_current AND plant IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY plant, unit, ts ORDER BY fetched_at DESC, quantity DESC NULLS LAST
    ) = 1
)

SELECT
    coalesce(new.plant, old.plant) AS plant,
    coalesce(new.unit, old.unit) AS unit,
    coalesce(new.ts, old.ts) AS ts,
    CASE WHEN new.ts IS NULL THEN old.kwh ELSE new.quantity END AS kwh,
    CASE
        WHEN old.ts IS NULL THEN 'inserted'
        WHEN new.ts IS NULL THEN 'kept'
        WHEN old.kwh IS NOT DISTINCT FROM new.quantity THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM old
FULL JOIN new
    ON old.plant = new.plant AND old.unit IS NOT DISTINCT FROM new.unit AND old.ts = new.ts
