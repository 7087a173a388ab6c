-- needs: data_test_failures
SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS reports_allowed FROM data_test_failures
