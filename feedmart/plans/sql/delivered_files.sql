-- Each delivery's five expected files, with their records as lists of fields, the header first.
WITH expected(table_name, required) AS (
    VALUES ('instagram_media', ['id', 'timestamp', 'username']),
        ('instagram_media_insights', ['id', 'reach', 'views']),
        ('tiktok_posts', ['business_username', 'create_time', 'item_id']),
        ('instagram_comments', ['comment_id', 'post_id', 'predicted_sentiment']),
        ('tiktok_comments', ['comment_id', 'post_id', 'predicted_sentiment'])
), files AS (
    SELECT DISTINCT delivery_id, file_name, regexp_replace(body, '^\x{FEFF}', '') || chr(10) AS text FROM csv_exports
), lines AS (
    SELECT *, regexp_extract_all(
        text, '(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|)(?:,(?:"(?:[^"]|"")*"|[^",\n][^,\n]*|))*\r?\n'
    ) AS lines
    FROM files
)
SELECT delivery_id, table_name, required, array_to_string(lines, '') = text AS well_quoted, [
    [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(regexp_replace(line, '\r?\n$', ','), '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ]
    FOR line IN lines IF NOT regexp_full_match(line, '\r?\n')
] AS records
FROM (SELECT DISTINCT delivery_id, expected.*, table_name || '.csv' AS file_name FROM csv_exports, expected)
    LEFT JOIN lines USING (delivery_id, file_name)
