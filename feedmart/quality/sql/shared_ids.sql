-- needs: content_performance, comment_sentiment
SELECT *, count(*) AS row_count
FROM (
    SELECT 'content_id' AS column_name, content_id AS id_value FROM content_performance
    UNION ALL SELECT 'comment_id', comment_id FROM comment_sentiment
)
GROUP BY ALL
HAVING count(*) > 1
