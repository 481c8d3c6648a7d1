SELECT column_name,
       CASE WHEN count(DISTINCT column_type) = 1 THEN min(column_type)
            WHEN bool_and(column_type IN ('int', 'bigint')) THEN 'bigint'
            WHEN bool_and(column_type IN ('int', 'bigint', 'double')) THEN 'double'
            ELSE 'string' END AS merged_type,
       count(DISTINCT layout)::INT AS layouts, count(DISTINCT file_name) AS files,
       coalesce(sum(filled), 0)::BIGINT AS filled_rows
FROM stored_columns LEFT JOIN filled_values USING (layout, column_name)
WHERE layout <> 'raw_trips'
GROUP BY column_name
