-- needs: content_performance, sentiment_counts
SELECT platform, content_id, account_name, content_format, engagement_rate,
    coalesce(total_comments, 0) AS total_comments_with_sentiment,
    coalesce(COLUMNS('(positive|neutral|negative)_comments'), 0),
    sentiment_counts.negative_comments / total_comments AS negative_comment_rate
FROM content_performance LEFT JOIN sentiment_counts USING (platform, content_id)
