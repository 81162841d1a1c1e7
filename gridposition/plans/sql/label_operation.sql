SELECT *
FROM labelled
