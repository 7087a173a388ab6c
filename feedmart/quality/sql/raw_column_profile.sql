-- needs: source_columns, raw_cells
SELECT table_name, column_name, count(row_id) AS row_count, count(row_id) - count(raw_value) AS null_values,
    count(*) FILTER (regexp_full_match(raw_value, ' *')) AS blank_values,
    count(*) FILTER (regexp_matches(raw_value, '^ | $') AND regexp_matches(raw_value, '[^ ]')) AS padded_values,
    count(DISTINCT raw_value) AS distinct_values, max(length(raw_value))::INT AS max_length
FROM source_columns LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY ALL
