-- needs: raw_rows
SELECT table_name, row_id, link_column AS column_name, link AS raw_value
FROM raw_rows AS child
    ANTI JOIN raw_rows AS parent ON parent.table_name = child.parent_table AND parent.key_value = child.link
WHERE trim(link, ' ') <> ''
