-- needs: period_content
WITH rates AS (
    SELECT *, engagement_total / reach AS x, negative_comments / total_comments AS y
    FROM period_content
    WHERE account_name IS NOT NULL AND engagement_rate IS NOT NULL AND total_comments > 0
), ranks AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM rates
    WINDOW by_x AS (PARTITION BY platform, account_name ORDER BY x),
        by_y AS (PARTITION BY platform, account_name ORDER BY y)
)
SELECT platform, account_name, count(*) AS contents, avg(engagement_rate) AS mean_rate, avg(y) AS mean_negative_rate,
    if(count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS rank_correlation
FROM ranks
GROUP BY ALL
