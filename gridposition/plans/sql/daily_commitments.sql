SELECT *
FROM commitment_days
