-- The content mart's independent columns as built from the loads before 2026.
-- needs: media_versions, insight_versions, post_versions
WITH staged AS (
    SELECT DISTINCT ON (export, content_id) *
    FROM (
        SELECT 'media' AS export, * FROM media_versions
        UNION ALL BY NAME SELECT 'insights' AS export, * FROM insight_versions
        UNION ALL BY NAME SELECT 'posts' AS export, * FROM post_versions
    )
    WHERE loaded_at < '2026-01-01 00:00:00+00'
    ORDER BY loaded_at DESC, row_id DESC
)
SELECT platform, content_id, account_name, published_at, content_format, likes, comments, shares, reach,
    video_views AS views,
    coalesce(likes + comments + shares + favorites + profile_views + new_followers, 0) AS engagement_total,
    video_duration
FROM staged
WHERE export = 'posts'
UNION ALL
SELECT m.platform, content_id, m.account_name, m.published_at, m.content_format, i.likes, m.comments_count, 0, i.reach,
    i.views, coalesce(i.total_interactions, i.likes + m.comments_count + i.saved + i.profile_visits + i.follows, 0),
    NULL
FROM (FROM staged WHERE export = 'media') AS m LEFT JOIN (FROM staged WHERE export = 'insights') AS i USING (content_id)
