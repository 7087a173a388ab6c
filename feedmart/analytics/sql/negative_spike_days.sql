-- needs: dated_comments, content_performance
WITH days AS (
    SELECT platform, account_name, comment_date, count(*) AS comments, sum(negative)::BIGINT AS negative_comments
    FROM dated_comments JOIN content_performance USING (platform, content_id)
    GROUP BY ALL
), compared AS (
    SELECT today.*, sum(earlier.comments)::BIGINT AS baseline_comments,
        sum(earlier.negative_comments)::BIGINT AS baseline_negative
    FROM days AS today JOIN days AS earlier USING (platform, account_name)
    WHERE today.comment_date - earlier.comment_date BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * FROM compared
WHERE comment_date BETWEEN '2025-03-01' AND '2026-03-31' AND negative_comments >= 5 AND baseline_comments >= 30
    AND negative_comments * baseline_comments >= 2 * baseline_negative * comments
