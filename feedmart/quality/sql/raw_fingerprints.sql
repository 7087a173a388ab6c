-- Each raw row's source values as one comparable list.
-- needs: raw_cells
SELECT table_name, row_id, loaded_at, list(raw_value ORDER BY column_name) AS source_values FROM raw_cells GROUP BY ALL
