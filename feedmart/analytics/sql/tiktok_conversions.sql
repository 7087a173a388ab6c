-- needs: period_content
WITH videos AS (
    SELECT *, list_sum([
        n FOR n IN [app_download_clicks, lead_submissions, phone_number_clicks, website_clicks] IF n >= 0
    ]) AS clicks
    FROM stage_tiktok_posts SEMI JOIN period_content USING (platform, content_id)
    WHERE account_name IS NOT NULL AND reach > 0
)
SELECT account_name, date_trunc('month', timezone('UTC', published_at))::DATE AS publish_month, count(*) AS videos,
    sum(greatest(COLUMNS(['reach', 'profile_views', 'new_followers']), 0))::BIGINT,
    count(clicks) AS tracked_videos, sum(clicks)::BIGINT AS conversions,
    1000 * sum(clicks) / sum(reach) FILTER (clicks IS NOT NULL) AS conversions_per_1000
FROM videos
GROUP BY ALL
