WITH held AS (
    SELECT DISTINCT struct_pack({trip_columns}) AS content FROM raw
), judged AS (
    SELECT *, CASE WHEN NOT {has_key} THEN 'null_key'
                   WHEN struct_pack({raw_key}) NOT IN (SELECT struct_pack({raw_key}) FROM raw WHERE {has_key}) THEN 'new'
                   WHEN held.content IS NOT NULL THEN 'unchanged'
                   ELSE 'changed' END AS outcome
    FROM (FROM current_rows UNION ALL FROM legacy_rows)
    LEFT JOIN held ON held.content IS NOT DISTINCT FROM struct_pack({trip_columns})
)
SELECT file_name, outcome, count(*) AS row_count, count(DISTINCT ({raw_key})) FILTER ({has_key}) AS key_count
FROM judged
GROUP BY ALL
