WITH held AS (
    SELECT layouts.layout, stored_columns.* EXCLUDE (layout)
    FROM stored_columns, (SELECT DISTINCT layout FROM filled_values) layouts
    WHERE stored_columns.layout = 'raw_trips'
), drifts AS (
    SELECT layout, column_name, held.column_type AS raw_type, found.column_type AS file_type,
           unnest([if(found.spelled IS NULL, 'missing', NULL), if(held.spelled IS NULL, 'extra', NULL),
                   if(held.spelled <> found.spelled, 'case', NULL), if(raw_type <> file_type, 'type', NULL)]) AS drift
    FROM held FULL JOIN (FROM stored_columns WHERE layout <> 'raw_trips') found USING (layout, column_name)
)
SELECT layout, file_name, column_name, drift, raw_type, file_type,
       if(drift = 'missing', files.file_rows, filled) AS affected_rows
FROM drifts
JOIN (SELECT DISTINCT layout, file_name, file_rows FROM filled_values) files USING (layout)
LEFT JOIN filled_values USING (layout, file_name, column_name)
WHERE drift IS NOT NULL
