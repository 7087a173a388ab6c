-- needs: stage_instagram_media, stage_instagram_insights
SELECT media.*, insights.* EXCLUDE (platform, content_id, content_source)
FROM stage_instagram_media AS media LEFT JOIN stage_instagram_insights AS insights USING (content_id)
