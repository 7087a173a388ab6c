-- needs: raw_cells
SELECT table_name, row_id, column_name, raw_value
FROM raw_cells
WHERE column_name IN ('id', 'item_id', 'comment_id', 'post_id') AND coalesce(trim(raw_value, ' '), '') = ''
