-- needs: instagram_content_metrics, stage_tiktok_posts
SELECT *, 100 * engagement_total / nullif(reach, 0) AS engagement_rate
FROM (
    SELECT platform, content_id, account_name, published_at, content_format, likes, comments_count, 0, views, reach,
        saved, profile_visits, follows, total_interactions, NULL,
        coalesce(total_interactions, likes + comments_count + saved + profile_visits + follows, 0)
    FROM instagram_content_metrics
    UNION ALL
    SELECT platform, content_id, account_name, published_at, content_format, likes, comments, shares, video_views,
        reach, favorites, profile_views, new_followers, NULL, video_duration,
        coalesce(likes + comments + shares + favorites + profile_views + new_followers, 0)
    FROM stage_tiktok_posts
) AS content(
    platform, content_id, account_name, published_at, content_format, likes, comments, shares, views, reach,
    saves_or_favorites, profile_visits_or_profile_views, new_followers_or_follows, total_interactions,
    video_duration, engagement_total
)
