WITH gaps AS (
    SELECT
        plant,
        lag(trade_date) OVER (PARTITION BY plant ORDER BY trade_date) + 1 AS gap_start,
        trade_date - 1 AS gap_end
    FROM capacity_days
    QUALIFY gap_start <= gap_end
)

SELECT
    gaps.plant,
    gap_start,
    gap_end,
    (gap_end - gap_start + 1)::INT AS gap_days,
    count(trade_date)::INT AS committed_days,
    coalesce(sum(commitment_kwh), 0) AS committed_kwh
FROM gaps
LEFT JOIN commitment_days c ON c.plant = gaps.plant AND trade_date BETWEEN gap_start AND gap_end
GROUP BY ALL
