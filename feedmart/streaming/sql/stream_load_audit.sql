-- needs: audit_dates, audit_blank_keys, audit_invalid_sentiment
WITH findings AS (
    SELECT DISTINCT table_name, row_id, 'blank' AS finding FROM audit_blank_keys
    UNION ALL SELECT table_name, row_id, 'label' FROM audit_invalid_sentiment
    UNION ALL SELECT table_name, row_id, 'date' FROM audit_dates
    UNION ALL
    SELECT table_name, row_id, 'repeat' FROM raw_rows
    WHERE trim(key_value, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY table_name, key_value ORDER BY loaded_at, row_id) > 1
)
SELECT table_name, loaded_at, count(DISTINCT row_id) AS row_count, count(*) FILTER (finding = 'blank') AS blank_keys,
    count(*) FILTER (finding = 'repeat') AS repeated_keys, count(*) FILTER (finding = 'label') AS invalid_sentiments,
    count(*) FILTER (finding = 'date') AS suspect_dates,
    CASE WHEN blank_keys + invalid_sentiments > 0 THEN 'error' WHEN count(finding) > 0 THEN 'warning' ELSE 'ok' END
        AS severity
FROM raw_rows LEFT JOIN findings USING (table_name, row_id)
GROUP BY table_name, loaded_at
