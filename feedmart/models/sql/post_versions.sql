WITH cleaned AS (
    SELECT row_id, loaded_at, nullif(trim(COLUMNS(* EXCLUDE (row_id, loaded_at)), ' '), '') FROM tiktok_posts
)
SELECT 'tiktok' AS platform, item_id AS content_id, business_username AS account_name,
    timezone('UTC', make_timestamp(
        (try_cast(regexp_extract(create_time, '^\d{1,10}(\.\d{1,6})?$') AS DECIMAL(30, 6)) * 1000000)::BIGINT
    )) AS published_at,
    'VIDEO' AS content_format,
    try_cast(regexp_extract(COLUMNS([
        'likes', 'comments', 'shares', 'video_views', 'reach', 'favorites', 'profile_views', 'new_followers',
        'total_time_watched'
    ]), '^[+-]?\d{1,15}$') AS BIGINT),
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS(['average_time_watched', 'full_video_watched_rate', 'video_duration']),
        '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
    ) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE),
    try_cast(regexp_extract(
        COLUMNS(['app_download_clicks', 'lead_submissions', 'phone_number_clicks', 'website_clicks']),
        '^[+-]?\d{1,15}$'
    ) AS BIGINT),
    loaded_at, row_id
FROM cleaned
WHERE item_id IS NOT NULL
