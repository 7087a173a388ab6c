-- needs: content_performance, comment_sentiment
SELECT platform, account_name, count(DISTINCT content_id) AS contents,
    count(DISTINCT labelled.content_id) AS commented_contents, count(comment_id) AS total_comments,
    avg((label = 'positivo')::INT) AS positive_share, avg((label = 'neutro')::INT) AS neutral_share,
    avg((label = 'negativo')::INT) AS negative_share,
    avg((label NOT IN ('positivo', 'neutro', 'negativo'))::INT) AS unlabelled_share
FROM content_performance
    LEFT JOIN (SELECT *, coalesce(sentiment, '') AS label FROM comment_sentiment) AS labelled
    USING (platform, content_id)
GROUP BY ALL
