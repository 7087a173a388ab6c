-- needs: comment_events, media_versions, post_versions
WITH announced AS (
    SELECT DISTINCT ON (platform, content_id) platform, content_id, account_name, published_at
    FROM (FROM media_versions UNION ALL BY NAME FROM post_versions)
    WHERE loaded_at BETWEEN published_at AND published_at + INTERVAL 72 HOUR
    ORDER BY loaded_at, row_id
)
SELECT announced.*, count(comment_id) AS comments, count(*) FILTER (sentiment = 'negativo') AS negative_comments,
    min(comment_timestamp) AS first_comment_at
FROM announced LEFT JOIN comment_events AS event
    ON announced.platform = event.platform AND announced.content_id = event.content_id
    AND comment_timestamp >= published_at AND comment_timestamp < published_at + INTERVAL 24 HOUR
GROUP BY ALL
