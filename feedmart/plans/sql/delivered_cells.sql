-- Every field of the accepted deliveries under the first header name that it has.
-- needs: validate_deliveries
WITH numbered AS (
    SELECT table_name, header, fields, row_number() OVER (ORDER BY delivery_id, n) AS row_id
    FROM (
        SELECT delivery_id, table_name, file.records[1] AS header, unnest(file.records) AS fields,
            generate_subscripts(file.records, 1) AS n
        FROM delivered_files AS file JOIN validate_deliveries USING (delivery_id, table_name)
        WHERE accepted
    )
    WHERE n > 1
)
SELECT table_name, row_id, to_timestamp(0) AS loaded_at, column_name,
    fields[list_position(header, column_name)] AS value
FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM numbered)
