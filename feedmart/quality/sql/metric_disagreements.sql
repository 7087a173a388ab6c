-- needs: content_with_sentiment
SELECT *, observed - declared AS difference
FROM (
    SELECT platform, content_id, 'likes' AS comparison, account_name, like_count AS declared, likes AS observed
    FROM instagram_content_metrics
    UNION ALL
    SELECT platform, content_id, 'comments', account_name, comments_count, comments FROM instagram_content_metrics
    UNION ALL
    SELECT platform, content_id, 'comment_rows', content.account_name, comments, total_comments_with_sentiment
    FROM content_performance AS content JOIN content_with_sentiment USING (platform, content_id)
)
WHERE declared <> observed
