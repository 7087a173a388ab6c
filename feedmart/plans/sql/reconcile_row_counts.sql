-- needs: validate_deliveries
SELECT delivery_id, table_name, records AS source_rows, if(accepted, records, 0) AS stored_rows,
    source_rows - stored_rows AS missing_rows, if(missing_rows = 0, 'ok', 'error') AS severity
FROM validate_deliveries
WHERE records IS NOT NULL
