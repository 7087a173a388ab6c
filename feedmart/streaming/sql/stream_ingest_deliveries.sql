-- needs: validate_deliveries
WITH keys AS (
    SELECT delivery_id, table_name, trim(unnest(file.records[2:])[list_position(
        file.records[1], list_intersect(required, ['id', 'item_id', 'comment_id'])[1]
    )], ' ') AS key_value
    FROM delivered_files AS file JOIN validate_deliveries USING (delivery_id, table_name)
    WHERE accepted
)
SELECT delivery_id, table_name, count(*) AS stored_rows, count(DISTINCT nullif(key_value, '')) AS distinct_keys
FROM keys
GROUP BY ALL
