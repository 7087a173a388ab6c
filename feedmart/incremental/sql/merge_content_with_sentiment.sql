-- needs: content_with_sentiment, content_at_cutoff, comments_at_cutoff
WITH earlier AS (
    SELECT platform, content_id, account_name, content_format, 100 * engagement_total / nullif(reach, 0),
        count(comment_id), count(*) FILTER (sentiment = 'positivo'), count(*) FILTER (sentiment = 'neutro'),
        count(*) FILTER (sentiment = 'negativo')
    FROM content_at_cutoff LEFT JOIN comments_at_cutoff USING (platform, content_id)
    GROUP BY ALL
), changed AS (
    SELECT * EXCLUDE (negative_comment_rate) FROM content_with_sentiment EXCEPT FROM earlier
)
SELECT merged.*, CASE
    WHEN earlier.content_id IS NULL THEN 'inserted'
    WHEN changed.content_id IS NULL THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM content_with_sentiment AS merged
    LEFT JOIN earlier USING (platform, content_id)
    LEFT JOIN changed USING (platform, content_id)
