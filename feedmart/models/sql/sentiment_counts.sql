-- needs: comment_sentiment
SELECT platform, content_id, count(*) AS total_comments,
    count(if(sentiment = 'positivo', 1, NULL)) AS positive_comments,
    count(if(sentiment = 'neutro', 1, NULL)) AS neutral_comments,
    count(if(sentiment = 'negativo', 1, NULL)) AS negative_comments
FROM comment_sentiment
WHERE content_id IS NOT NULL
GROUP BY ALL
