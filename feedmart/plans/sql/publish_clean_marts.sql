-- needs: shared_ids, negative_metrics
WITH content AS (
    SELECT 'content_performance' AS mart, platform, content_id, CASE
        WHEN account_name IS NULL OR published_at IS NULL OR content_format IS NULL THEN 'incomplete'
        WHEN content_id IN (SELECT id_value FROM shared_ids WHERE column_name = 'content_id') THEN 'shared_id'
        WHEN content_id IN (SELECT content_id FROM negative_metrics WHERE contains(source, platform))
            THEN 'negative_metric'
        ELSE 'published'
    END AS outcome
    FROM content_performance
), comments AS (
    SELECT 'comment_sentiment', platform, content_id, CASE
        WHEN content_id IS NULL OR comment_timestamp IS NULL OR sentiment IS NULL THEN 'incomplete'
        WHEN comment_id IN (SELECT id_value FROM shared_ids WHERE column_name = 'comment_id') THEN 'shared_id'
        WHEN sentiment NOT IN ('positivo', 'neutro', 'negativo') THEN 'bad_label'
        WHEN confidence_sentiment NOT BETWEEN 0 AND 1 THEN 'bad_confidence'
        WHEN content.outcome IS DISTINCT FROM 'published' THEN 'no_parent'
        ELSE 'published'
    END
    FROM comment_sentiment LEFT JOIN content USING (platform, content_id)
)
SELECT mart, platform, outcome, count(*) AS row_count FROM (FROM content UNION ALL FROM comments) GROUP BY ALL
