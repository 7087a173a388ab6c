-- needs: content_with_sentiment
WITH mart_rows AS (
    SELECT 'content_performance' AS mart, platform, content_id, engagement_total AS control FROM content_performance
    UNION ALL SELECT 'comment_sentiment', platform, content_id, (sentiment = 'negativo')::INT FROM comment_sentiment
    UNION ALL SELECT 'content_with_sentiment', platform, content_id, negative_comments FROM content_with_sentiment
), expected AS (
    FROM unnest(['content_performance', 'comment_sentiment', 'content_with_sentiment']) AS marts(mart),
        unnest(['instagram', 'tiktok']) AS platforms(platform)
)
SELECT mart, platform, count(mart_rows.mart) AS row_count, count(DISTINCT content_id) AS contents,
    coalesce(sum(control), 0)::BIGINT AS control_total
FROM expected LEFT JOIN mart_rows USING (mart, platform)
GROUP BY ALL
