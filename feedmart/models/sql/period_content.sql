-- The content of the analysis period with its comment counts, which are null without comments.
-- needs: content_performance, sentiment_counts
SELECT *, date_trunc('month', publish_date)::DATE AS publish_month
FROM content_performance LEFT JOIN sentiment_counts USING (platform, content_id)
WHERE publish_date BETWEEN '2025-03-01' AND '2026-03-31'
