SELECT *
FROM positions
