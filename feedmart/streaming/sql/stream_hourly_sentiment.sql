-- needs: comment_events
SELECT platform, hour_start, count(*) AS comments, count(*) FILTER (sentiment = 'positivo') AS positive_comments,
    count(*) FILTER (sentiment = 'neutro') AS neutral_comments,
    count(*) FILTER (sentiment = 'negativo') AS negative_comments
FROM comment_events
GROUP BY ALL
