SELECT * EXCLUDE (operation)
FROM labelled
