SELECT * EXCLUDE (amount_mmcop, operation)
FROM labelled
