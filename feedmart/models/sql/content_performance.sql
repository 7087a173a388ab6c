-- needs: unified_content
SELECT platform, content_id, account_name, published_at,
    timezone('UTC', published_at)::DATE AS publish_date, dayofweek(publish_date)::INT AS weekday,
    content_format, likes, comments, shares, reach, views, engagement_total, engagement_rate, video_duration
FROM unified_content
