-- needs: comment_sentiment
SELECT * FROM comment_sentiment WHERE platform = 'instagram'
