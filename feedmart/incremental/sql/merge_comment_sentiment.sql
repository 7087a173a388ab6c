-- needs: comment_sentiment, comments_at_cutoff
SELECT merged.*, CASE
    WHEN earlier.comment_id IS NULL THEN 'inserted'
    WHEN merged IS DISTINCT FROM earlier THEN 'updated'
    ELSE 'unchanged'
END AS action
FROM comment_sentiment AS merged LEFT JOIN comments_at_cutoff AS earlier USING (platform, comment_id)
