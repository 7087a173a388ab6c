-- needs: period_content
SELECT account_name,
    list_max([start FOR start IN [0, 15, 30, 60, 180] IF start <= video_duration]) AS band_start_seconds,
    count(*) AS videos, sum(video_views)::BIGINT AS views,
    weighted_avg(total_time_watched / video_views, if(total_time_watched >= 0, video_views, NULL)) AS seconds_per_view,
    weighted_avg(full_video_watched_rate, if(full_video_watched_rate BETWEEN 0 AND 1, video_views, NULL))
        AS completion_rate
FROM stage_tiktok_posts SEMI JOIN period_content USING (platform, content_id)
WHERE account_name IS NOT NULL AND video_duration > 0 AND video_views > 0
GROUP BY ALL
