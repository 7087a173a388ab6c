SELECT 'instagram_media' AS table_name, * FROM instagram_media
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL SELECT 'instagram_media_insights', * FROM instagram_media_insights
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL SELECT 'tiktok_posts', * FROM tiktok_posts
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL SELECT 'instagram_comments', * FROM instagram_comments
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
UNION ALL SELECT 'tiktok_comments', * FROM tiktok_comments
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, loaded_at))))
