-- needs: insight_versions, post_versions
WITH snapshots AS (
    SELECT DISTINCT ON (platform, content_id, loaded_at) *
    FROM (
        SELECT platform, content_id, likes, reach, views, loaded_at, row_id FROM insight_versions
        UNION ALL SELECT platform, content_id, likes, reach, video_views, loaded_at, row_id FROM post_versions
    )
    ORDER BY row_id DESC
), openings AS (
    FROM snapshots
    QUALIFY [likes, reach, views]
        IS DISTINCT FROM lag([likes, reach, views]) OVER (PARTITION BY platform, content_id ORDER BY loaded_at)
)
SELECT platform, content_id, (row_number() OVER loads)::INT AS version, loaded_at AS valid_from,
    lead(loaded_at) OVER loads AS valid_to, likes, reach, views
FROM openings
WINDOW loads AS (PARTITION BY platform, content_id ORDER BY loaded_at)
