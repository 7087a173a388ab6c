-- needs: content_performance, content_at_cutoff
WITH changed AS (
    SELECT * EXCLUDE (publish_date, weekday, engagement_rate) FROM content_performance EXCEPT FROM content_at_cutoff
)
SELECT merged.*, CASE
    WHEN earlier.content_id IS NULL THEN 'inserted'
    WHEN changed.content_id IS NULL THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM content_performance AS merged
    LEFT JOIN content_at_cutoff AS earlier USING (platform, content_id)
    LEFT JOIN changed USING (platform, content_id)
