SELECT *
FROM fleet
