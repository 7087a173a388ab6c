-- needs: raw_rows, readable_times
SELECT table_name, row_id, time_column AS column_name,
    CASE
        WHEN time_column = 'create_time' THEN CASE
            WHEN NOT regexp_full_match(time_text, '\d+(\.\d+)?') THEN 'date_format'
            WHEN split_part(time_text, '.', 1)::DOUBLE
                NOT BETWEEN epoch(DATE '2025-03-01') AND epoch(DATE '2026-04-01') - 1 THEN 'out_of_period'
        END
        WHEN instant IS NULL OR NOT regexp_matches(time_text, '^\d{4}-\d\d-\d\d ') THEN 'date_format'
        WHEN timezone('UTC', instant)::DATE NOT BETWEEN '2025-03-01' AND '2026-03-31' THEN 'out_of_period'
    END AS check_name,
    time_text AS raw_value
FROM raw_rows LEFT JOIN readable_times ON text = trim(time_text, ' ')
WHERE trim(time_text, ' ') <> '' AND check_name IS NOT NULL
