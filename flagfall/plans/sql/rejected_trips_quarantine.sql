SELECT *, {broken_rules} AS reasons FROM raw WHERE NOT {is_valid}
