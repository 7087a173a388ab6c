-- needs: delivered_cells
PIVOT (SELECT * EXCLUDE (table_name) FROM delivered_cells WHERE table_name = 'tiktok_posts')
ON column_name IN (
    'item_id', 'create_time', 'business_username', 'likes', 'comments', 'shares', 'video_views', 'reach', 'favorites',
    'profile_views', 'new_followers', 'total_time_watched', 'average_time_watched', 'full_video_watched_rate',
    'video_duration', 'app_download_clicks', 'lead_submissions', 'phone_number_clicks', 'website_clicks'
)
USING max(value)
