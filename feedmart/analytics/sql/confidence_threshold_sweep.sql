-- needs: most_negative_platform
WITH totals AS (
    SELECT min_confidence_pct, account_name, platform, count(*) AS total_comments,
        count(*) FILTER (sentiment = 'negativo') AS negative_comments
    FROM comment_sentiment JOIN period_content USING (platform, content_id),
        unnest([0, 50, 60, 70, 80, 90]) AS thresholds(min_confidence_pct)
    WHERE confidence_sentiment BETWEEN min_confidence_pct / 100 AND 1
    GROUP BY ALL
)
SELECT DISTINCT ON (min_confidence_pct, totals.account_name) totals.*,
    totals.negative_comments / totals.total_comments AS negative_comment_rate,
    totals.platform = usual.platform AS same_platform
FROM totals JOIN most_negative_platform AS usual ON totals.account_name IS NOT DISTINCT FROM usual.account_name
ORDER BY totals.negative_comments / totals.total_comments DESC, totals.platform
