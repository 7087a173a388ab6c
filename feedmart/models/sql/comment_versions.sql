-- needs: readable_times
WITH cleaned AS (
    SELECT row_id, loaded_at, nullif(trim(COLUMNS(* EXCLUDE (row_id, loaded_at)), ' '), '')
    FROM (SELECT 'instagram' AS platform, * FROM instagram_comments UNION ALL SELECT 'tiktok', * FROM tiktok_comments)
)
SELECT platform, post_id AS content_id, comment_id, instant AS comment_timestamp,
    lower(predicted_sentiment) AS sentiment,
    nullif(nullif(try_cast(
        regexp_extract(confidence_sentiment, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE
    ), 'inf'::DOUBLE), '-inf'::DOUBLE) AS confidence_sentiment,
    loaded_at, row_id
FROM cleaned LEFT JOIN readable_times ON text = cleaned.comment_timestamp
WHERE comment_id IS NOT NULL
