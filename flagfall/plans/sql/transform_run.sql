SELECT 'staging' AS node, 'table' AS node_kind, 'STAGING' AS namespace, count(*) AS row_count, 'success' AS status
FROM staging
UNION ALL SELECT 'daily_summary', 'view', 'FINAL', count(DISTINCT trip_day), 'success' FROM trips
UNION ALL SELECT 'hourly_patterns', 'view', 'FINAL', count(DISTINCT trip_hour), 'success' FROM trips
UNION ALL SELECT 'not_null_' || column_name, 'test', 'STAGING', failures, if(failures = 0, 'pass', 'fail')
FROM not_null_tests
