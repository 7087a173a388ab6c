-- needs: comment_sentiment
WITH first_rows AS (
    SELECT platform, comment_id, sentiment AS first_sentiment
    FROM comment_versions
    QUALIFY row_number() OVER (PARTITION BY platform, comment_id ORDER BY loaded_at, row_id) = 1
        AND count(*) OVER (PARTITION BY platform, comment_id) > 1
), pairs AS (
    SELECT platform, first_sentiment, sentiment AS final_sentiment
    FROM first_rows JOIN comment_sentiment USING (platform, comment_id)
), counted AS (
    SELECT platform,
        CASE
            WHEN COLUMNS('_sentiment') IS NULL THEN 'missing'
            WHEN COLUMNS('_sentiment') IN ('positivo', 'neutro', 'negativo') THEN COLUMNS('_sentiment')
            ELSE 'other'
        END,
        count(*) AS comments
    FROM pairs
    GROUP BY ALL
)
SELECT *, comments / sum(comments) OVER (PARTITION BY platform, first_sentiment) AS share FROM counted
