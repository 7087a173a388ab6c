-- needs: period_content
SELECT DISTINCT ON (video.content_id) video.content_id AS tiktok_id, reel.content_id AS instagram_id, account_name,
    (epoch_us(video.published_at) - epoch_us(reel.published_at)) / 1e6 AS gap_seconds,
    video.engagement_rate AS tiktok_rate, reel.engagement_rate AS instagram_rate
FROM period_content AS video JOIN content_performance AS reel USING (account_name)
WHERE video.platform = 'tiktok' AND reel.platform = 'instagram' AND reel.content_format = 'REELS'
    AND abs(gap_seconds) <= 3 * 3600
ORDER BY abs(gap_seconds), reel.published_at, reel.content_id
