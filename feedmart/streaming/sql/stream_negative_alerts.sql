-- needs: comment_events
SELECT platform, content_id, hour_start - to_hours(back) AS window_start, count(*) AS comments,
    count(*) FILTER (sentiment = 'negativo') AS negative_comments
FROM comment_events, range(6) AS hours(back)
GROUP BY ALL
HAVING comments >= 10 AND 2 * negative_comments >= comments
