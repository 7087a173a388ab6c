-- needs: period_content
SELECT DISTINCT ON (account_name) *,
    ((20000 * negative_comments + total_comments) // (2 * total_comments)) / 10000 AS negative_comment_rate
FROM (
    SELECT account_name, platform, sum(COLUMNS(['total_comments', 'negative_comments']))::BIGINT
    FROM period_content
    WHERE total_comments > 0
    GROUP BY ALL
)
ORDER BY account_name NULLS LAST, negative_comments / total_comments DESC, platform
