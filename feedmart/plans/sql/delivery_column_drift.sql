-- needs: validate_deliveries, source_columns
WITH sound AS (
    SELECT delivery_id, table_name, verdict.records, file.records[1] AS header
    FROM delivered_files AS file JOIN validate_deliveries AS verdict USING (delivery_id, table_name)
    WHERE status = 'ok'
), findings AS (
    SELECT delivery_id, table_name, records, column_name, 'absent' AS finding
    FROM sound JOIN source_columns USING (table_name)
    WHERE NOT list_contains(header, column_name)
    UNION ALL
    SELECT delivery_id, table_name, records, column_name, 'undocumented'
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM sound)
        ANTI JOIN source_columns USING (table_name, column_name)
)
SELECT table_name, column_name, finding, count(*) AS files, sum(records)::BIGINT AS records,
    min(delivery_id) AS first_delivery, max(delivery_id) AS last_delivery
FROM findings
GROUP BY table_name, column_name, finding
