-- needs: raw_fingerprints
SELECT table_name, loaded_at, count(*) AS received, count(*) FILTER (copy = 1) AS appended,
    count(*) FILTER (copy > 1) AS duplicates
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, source_values ORDER BY loaded_at, row_id) AS copy
    FROM raw_fingerprints
)
GROUP BY ALL
