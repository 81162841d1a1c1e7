-- A deficit is met in full if the pool suffices with that deficit as everyone's ceiling.
WITH listed AS (
    SELECT
        trader_id,
        trade_date,
        plant,
        -net_kwh AS deficit_kwh,
        sum(greatest(net_kwh, 0)) OVER (PARTITION BY trader_id, trade_date) AS pool_kwh
    FROM listings
    JOIN nets USING (plant)
    QUALIFY net_kwh < 0
),

tested AS (
    SELECT a.*, sum(least(a.deficit_kwh, b.deficit_kwh)) <= a.pool_kwh AS in_full
    FROM listed a
    JOIN listed b USING (trader_id, trade_date)
    GROUP BY a.trader_id, a.trade_date, a.plant, a.deficit_kwh, a.pool_kwh
)

SELECT
    * EXCLUDE (in_full),
    CASE
        WHEN in_full THEN deficit_kwh
        ELSE (pool_kwh - coalesce(sum(deficit_kwh) FILTER (in_full) OVER pool, 0))
            / count(*) FILTER (NOT in_full) OVER pool
    END AS covered_kwh
FROM tested
WINDOW pool AS (PARTITION BY trader_id, trade_date)
