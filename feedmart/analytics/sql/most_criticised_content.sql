-- needs: period_content
SELECT account_name,
    (row_number() OVER (PARTITION BY account_name ORDER BY score DESC, platform, content_id))::INT AS position,
    platform, content_id, total_comments, negative_comments, score
FROM (
    SELECT *, total_comments AS n, negative_comments AS k, 1.96::DOUBLE AS z,
        (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z) AS score
    FROM period_content
    WHERE account_name IS NOT NULL AND negative_comments > 0
)
QUALIFY position <= 3
