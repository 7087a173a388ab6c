-- needs: dated_comments
WITH usable AS (
    SELECT *, len([cut FOR cut IN [2e-1, 4e-1, 6e-1, 8e-1] IF confidence_sentiment >= cut]) AS band
    FROM dated_comments
    WHERE in_period AND sentiment IN ('positivo', 'neutro', 'negativo') AND confidence_sentiment BETWEEN 0 AND 1
), months AS (
    SELECT platform, comment_month, count(*) AS comments, avg(negative) AS negative_share,
        avg(confidence_sentiment) AS mean_confidence
    FROM usable
    GROUP BY ALL
), cells AS (
    SELECT platform, comment_month, sentiment, band, (count(comment_id) + 1) / (any_value(comments) + 15) AS share
    FROM (FROM months, unnest(['positivo', 'neutro', 'negativo']) AS labels(sentiment), range(5) AS bands(band))
        LEFT JOIN usable USING (platform, comment_month, sentiment, band)
    GROUP BY ALL
), indexes AS (
    SELECT platform, p.comment_month, sum((p.share - q.share) * ln(p.share / q.share)) AS stability_index
    FROM cells AS p JOIN cells AS q USING (platform, sentiment, band)
    WHERE p.comment_month = q.comment_month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT * FROM months LEFT JOIN indexes USING (platform, comment_month)
