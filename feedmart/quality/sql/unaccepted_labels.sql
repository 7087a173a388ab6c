-- needs: comment_sentiment
SELECT platform, sentiment, count(*) AS comments, min(comment_timestamp) AS first_comment_at,
    max(comment_timestamp) AS last_comment_at
FROM comment_sentiment
WHERE sentiment NOT IN ('positivo', 'neutro', 'negativo')
GROUP BY ALL
