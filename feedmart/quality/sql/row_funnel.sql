-- needs: raw_rows, media_versions, insight_versions, post_versions, comment_versions, content_performance
WITH survivors AS (
    (SELECT DISTINCT ON (table_name, content_id) table_name, row_id, platform, content_id
    FROM (
        SELECT 'instagram_media' AS table_name, * FROM media_versions
        UNION ALL BY NAME SELECT 'instagram_media_insights' AS table_name, * FROM insight_versions
        UNION ALL BY NAME SELECT 'tiktok_posts' AS table_name, * FROM post_versions
    )
    ORDER BY loaded_at DESC, row_id DESC)
    UNION ALL
    (SELECT DISTINCT ON (platform, comment_id) platform || '_comments', row_id, platform, content_id
    FROM comment_versions
    ORDER BY comment_timestamp DESC NULLS LAST, loaded_at DESC, row_id DESC)
), fates AS (
    SELECT table_name, CASE
        WHEN coalesce(trim(key_value, ' '), '') = '' THEN 'blank_key'
        WHEN survivors.platform IS NULL THEN 'superseded'
        WHEN content.engagement_total IS NULL THEN 'no_content'
        WHEN published_at IS NULL THEN 'undated'
        WHEN publish_date NOT BETWEEN '2025-03-01' AND '2026-03-31' THEN 'out_of_period'
        WHEN engagement_rate IS NULL AND key_column <> 'comment_id' THEN 'unrated'
        ELSE 'reported'
    END AS outcome
    FROM raw_rows
        LEFT JOIN survivors USING (table_name, row_id)
        LEFT JOIN content_performance AS content USING (platform, content_id)
)
SELECT table_name, outcome, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM fates
GROUP BY table_name, outcome
