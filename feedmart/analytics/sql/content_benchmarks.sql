-- needs: period_content
SELECT platform, content_id, account_name, content_format, engagement_rate,
    cume_dist() OVER (PARTITION BY platform, content_format ORDER BY engagement_total / reach) AS market_percentile,
    cume_dist() OVER (peer_group ORDER BY engagement_total / reach) AS peer_percentile,
    count(*) OVER peer_group AS peers, median(engagement_rate) OVER peer_group AS peer_median_rate
FROM period_content
WHERE account_name IS NOT NULL AND engagement_rate IS NOT NULL
WINDOW peer_group AS (PARTITION BY platform, content_format, account_name)
