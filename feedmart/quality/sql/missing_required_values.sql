-- needs: content_performance, comment_sentiment
SELECT * FROM (
    SELECT 'content_performance' AS mart, platform, content_id AS record_id, unnest([
        if(account_name IS NULL, 'account_name', NULL),
        if(published_at IS NULL, 'published_at', NULL),
        if(content_format IS NULL, 'content_format', NULL)
    ]) AS column_name
    FROM content_performance
    UNION ALL
    SELECT 'comment_sentiment', platform, comment_id, unnest([
        if(content_id IS NULL, 'content_id', NULL),
        if(comment_timestamp IS NULL, 'comment_timestamp', NULL),
        if(sentiment IS NULL, 'sentiment', NULL)
    ])
    FROM comment_sentiment
)
WHERE column_name IS NOT NULL
