-- needs: dated_comments, period_content
WITH delays AS (
    SELECT platform, content_format, negative, (epoch_us(comment_timestamp) - epoch_us(published_at)) / 3600e6 AS hours,
        cume_dist() OVER (PARTITION BY platform, content_format ORDER BY hours) AS share_so_far
    FROM dated_comments JOIN period_content USING (platform, content_id)
)
SELECT platform, content_format,
    CASE
        WHEN hours < 0 THEN 'before' WHEN hours < 1 THEN 'hour' WHEN hours < 6 THEN 'six_hours'
        WHEN hours < 24 THEN 'day' WHEN hours < 168 THEN 'week' ELSE 'later'
    END AS delay_band,
    count(*) AS comments, avg(negative) AS negative_share, max(share_so_far) AS cumulative_share
FROM delays
GROUP BY ALL
