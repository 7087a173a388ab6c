-- needs: comment_events
WITH steps AS (
    SELECT *, comment_timestamp - INTERVAL 30 MINUTE
        > lag(comment_timestamp) OVER (PARTITION BY platform, content_id ORDER BY comment_timestamp) AS after_pause
    FROM comment_events
), runs AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY platform, content_id ORDER BY comment_timestamp) AS run
    FROM steps
)
SELECT platform, content_id, min(comment_timestamp) AS first_comment_at, max(comment_timestamp) AS last_comment_at,
    count(*) AS comments, count(*) FILTER (sentiment = 'negativo') AS negative_comments
FROM runs
GROUP BY platform, content_id, run
HAVING comments >= 5
