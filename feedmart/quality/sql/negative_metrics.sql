-- needs: stage_instagram_media, stage_tiktok_posts
SELECT 'stg_instagram__media' AS source, content_id, metric, value
FROM stage_instagram_media UNPIVOT (value FOR metric IN (like_count, comments_count))
WHERE value < 0
UNION ALL
SELECT 'stg_tiktok__posts', content_id, metric, value
FROM stage_tiktok_posts UNPIVOT (value FOR metric IN (likes, comments, shares, video_views, reach))
WHERE value < 0
