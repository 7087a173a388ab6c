-- needs: readable_times
WITH cleaned AS (
    SELECT row_id, loaded_at, nullif(trim(COLUMNS(* EXCLUDE (row_id, loaded_at)), ' '), '') FROM instagram_media
)
SELECT 'instagram' AS platform, id AS content_id, username AS account_name, instant AS published_at,
    lower(content_source) AS content_source, upper(media_type) AS media_type,
    upper(media_product_type) AS content_format,
    try_cast(regexp_extract(COLUMNS(['like_count', 'comments_count']), '^[+-]?\d{1,15}$') AS BIGINT),
    CASE lower(is_comment_enabled) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_comment_enabled,
    loaded_at, row_id
FROM cleaned LEFT JOIN readable_times ON text = "timestamp"
WHERE id IS NOT NULL
