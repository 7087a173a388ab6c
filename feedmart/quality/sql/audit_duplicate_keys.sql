-- needs: raw_rows, raw_fingerprints
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT loaded_at) AS loads,
    count(DISTINCT source_values) AS variants
FROM raw_rows JOIN raw_fingerprints USING (table_name, row_id, loaded_at)
WHERE trim(key_value, ' ') <> ''
GROUP BY ALL
HAVING count(*) > 1
