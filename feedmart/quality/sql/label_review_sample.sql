-- needs: dated_comments
SELECT platform, comment_id, content_id, comment_month, sentiment, confidence_sentiment,
    count(*) OVER stratum AS stratum_comments, greatest(count(*) OVER stratum / 20, 1) AS weight
FROM dated_comments
WHERE in_period AND sentiment IN ('positivo', 'neutro', 'negativo')
WINDOW stratum AS (PARTITION BY platform, comment_month, sentiment)
QUALIFY row_number() OVER (stratum ORDER BY sha256(platform || ':' || comment_id)) <= 20
