-- What the audit looks at in each raw row. `parent_table` is null where a row refers to nothing.
SELECT 'instagram_media' AS table_name, row_id, loaded_at, 'id' AS key_column, id AS key_value,
    NULL AS parent_table, NULL AS link_column, NULL AS link, 'timestamp' AS time_column, "timestamp" AS time_text,
    NULL AS label
FROM instagram_media
UNION ALL
SELECT 'instagram_media_insights', row_id, loaded_at, 'id', id, 'instagram_media', 'id', id, NULL, NULL, NULL
FROM instagram_media_insights
UNION ALL
SELECT 'tiktok_posts', row_id, loaded_at, 'item_id', item_id, NULL, NULL, NULL, 'create_time', create_time, NULL
FROM tiktok_posts
UNION ALL
SELECT 'instagram_comments', row_id, loaded_at, 'comment_id', comment_id, 'instagram_media', 'post_id', post_id,
    'comment_timestamp', comment_timestamp, predicted_sentiment
FROM instagram_comments
UNION ALL
SELECT 'tiktok_comments', row_id, loaded_at, 'comment_id', comment_id, 'tiktok_posts', 'post_id', post_id,
    'comment_timestamp', comment_timestamp, predicted_sentiment
FROM tiktok_comments
