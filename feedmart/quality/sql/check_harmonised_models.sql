-- needs: data_test_failures
SELECT model, test, column_name, failures FROM data_test_failures WHERE layer = 'intermediate'
