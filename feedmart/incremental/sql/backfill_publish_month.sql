-- needs: content_performance, content_at_cutoff
WITH builds AS (
    SELECT *, date_trunc('month', timezone('UTC', published_at))::DATE AS publish_month,
        is_earlier = (publish_month IS DISTINCT FROM '2025-12-01') AS is_kept
    FROM (
        SELECT true AS is_earlier, * FROM content_at_cutoff
        UNION ALL BY NAME SELECT false AS is_earlier, * FROM content_performance
    )
)
SELECT platform, publish_month, count(*) FILTER (is_earlier) AS contents_before,
    count(*) FILTER (is_kept) AS contents_after,
    sum(if(is_earlier, engagement_total, 0))::BIGINT AS engagement_before,
    sum(if(is_kept, engagement_total, 0))::BIGINT AS engagement_after
FROM builds
WHERE is_earlier OR is_kept
GROUP BY ALL
