-- needs: delivered_files
WITH judged AS (
    SELECT *, [name FOR name IN required IF NOT list_contains(coalesce(records[1], []), name)] AS missing,
        CASE
            WHEN records IS NULL THEN 'missing_file'
            WHEN well_quoted IS NOT TRUE OR list_max([len(r) FOR r IN records]) > len(records[1]) THEN 'malformed'
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN len(records) = 1 THEN 'no_rows'
            ELSE 'ok'
        END AS status
    FROM delivered_files
)
SELECT delivery_id, table_name, status,
    if(status = 'missing_columns', array_to_string(missing, ', '), NULL) AS missing_columns,
    if(status IN ('missing_file', 'malformed'), NULL, greatest(len(records) - 1, 0)) AS records,
    bool_and(status = 'ok') OVER (PARTITION BY delivery_id) AS accepted
FROM judged
