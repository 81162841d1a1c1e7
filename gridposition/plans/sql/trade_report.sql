SELECT *
FROM fleet
SEMI JOIN portfolio USING (plant)
