-- needs: content_performance, comment_sentiment, stage_instagram_insights
SELECT model, record_id, content_id
FROM (
    SELECT 'stg_instagram__insights' AS model, content_id AS record_id, platform, content_id
    FROM stage_instagram_insights
    UNION ALL SELECT 'stg_' || platform || '__comments', comment_id, platform, content_id FROM comment_sentiment
) ANTI JOIN content_performance USING (platform, content_id)
WHERE content_id IS NOT NULL
