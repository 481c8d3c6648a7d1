SELECT DISTINCT {trip_columns} FROM raw
