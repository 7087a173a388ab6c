-- needs: content_performance, sentiment_counts
SELECT platform, account_name, sum(COLUMNS('_comments$'))::BIGINT
FROM content_performance JOIN sentiment_counts USING (platform, content_id)
GROUP BY ALL
