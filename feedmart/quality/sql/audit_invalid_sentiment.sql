-- needs: raw_rows
SELECT table_name, row_id, 'predicted_sentiment' AS column_name, label AS raw_value
FROM raw_rows
WHERE key_column = 'comment_id' AND coalesce(lower(trim(label, ' ')), '') NOT IN ('positivo', 'neutro', 'negativo')
