-- needs: sentiment_counts, comments_at_cutoff
WITH earlier AS (
    SELECT platform, content_id, count(*) AS total_before, count(*) FILTER (sentiment = 'negativo') AS negative_before
    FROM comments_at_cutoff
    WHERE content_id IS NOT NULL
    GROUP BY ALL
)
SELECT platform, content_id, coalesce(COLUMNS('_(before|comments)$'), 0)
FROM earlier FULL JOIN sentiment_counts USING (platform, content_id)
