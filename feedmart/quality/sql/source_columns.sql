-- The 52 source columns, whether or not their tables have rows.
SELECT table_name, column_name
FROM (
    SELECT 'instagram_media' AS table_name, count(COLUMNS(*)) FROM instagram_media
    UNION ALL BY NAME SELECT 'instagram_media_insights' AS table_name, count(COLUMNS(*)) FROM instagram_media_insights
    UNION ALL BY NAME SELECT 'tiktok_posts' AS table_name, count(COLUMNS(*)) FROM tiktok_posts
    UNION ALL BY NAME SELECT 'instagram_comments' AS table_name, count(COLUMNS(*)) FROM instagram_comments
    UNION ALL BY NAME SELECT 'tiktok_comments' AS table_name, count(COLUMNS(*)) FROM tiktok_comments
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id, loaded_at))))
