SELECT *, failures = 0 AS passed FROM not_null_tests
