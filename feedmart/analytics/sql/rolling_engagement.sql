-- needs: period_content
SELECT DISTINCT platform, account_name, publish_date,
    count(*) OVER week AS contents_7d, 100 * sum(engagement_total) OVER week / sum(reach) OVER week AS rate_7d,
    count(*) OVER month AS contents_28d, 100 * sum(engagement_total) OVER month / sum(reach) OVER month AS rate_28d
FROM period_content
WHERE account_name IS NOT NULL AND reach > 0
WINDOW week AS (PARTITION BY platform, account_name ORDER BY publish_date RANGE INTERVAL 6 DAY PRECEDING),
    month AS (PARTITION BY platform, account_name ORDER BY publish_date RANGE INTERVAL 27 DAY PRECEDING)
