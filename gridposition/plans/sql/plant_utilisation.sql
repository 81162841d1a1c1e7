WITH months AS (
    SELECT
        plant,
        date_trunc('month', trade_date)::DATE AS trade_month,
        count(*)::INT AS day_count,
        (count(*) FILTER (commitment_kwh > capacity_kwh))::INT AS overcommitted_days,
        sum(capacity_kwh) AS capacity_kwh,
        sum(commitment_kwh) AS commitment_kwh,
        CASE
            WHEN sum(capacity_kwh) > 0 THEN sum(commitment_kwh) / sum(capacity_kwh)
        END AS utilisation
    FROM nets
    GROUP BY 1, 2
)

SELECT
    *,
    CASE
        WHEN utilisation IS NOT NULL
            THEN rank() OVER (PARTITION BY trade_month ORDER BY utilisation DESC NULLS LAST)
    END AS fleet_rank
FROM months
