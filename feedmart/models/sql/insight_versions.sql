WITH cleaned AS (
    SELECT row_id, loaded_at, nullif(trim(COLUMNS(* EXCLUDE (row_id, loaded_at)), ' '), '')
    FROM instagram_media_insights
)
SELECT 'instagram' AS platform, id AS content_id, lower(content_source) AS content_source,
    try_cast(regexp_extract(COLUMNS(* EXCLUDE (row_id, loaded_at, id, content_source)), '^[+-]?\d{1,15}$') AS BIGINT),
    loaded_at, row_id
FROM cleaned
WHERE id IS NOT NULL
