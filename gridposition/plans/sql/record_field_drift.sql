WITH members AS (
    SELECT feed, response_id, fetched_at, member.key AS field_name, member.type AS kind
    FROM raw_records, json_each(item) AS member
    WHERE json_type(item) = 'OBJECT'
    QUALIFY row_number() OVER (
        PARTITION BY feed, response_id, record_no, member.key ORDER BY member.id DESC
    ) = 1
)

SELECT
    feed,
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS record_count,
    count(DISTINCT response_id) AS reply_count,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM members
GROUP BY ALL
