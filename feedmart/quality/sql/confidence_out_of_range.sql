-- needs: comment_sentiment
SELECT platform, comment_id, confidence_sentiment FROM comment_sentiment WHERE confidence_sentiment NOT BETWEEN 0 AND 1
