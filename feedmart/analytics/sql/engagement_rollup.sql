-- needs: period_content
SELECT grouping(account_name) = 0 AS by_account, grouping(platform) = 0 AS by_platform,
    grouping(content_format) = 0 AS by_format, account_name, platform, content_format, count(*) AS contents,
    sum(engagement_total)::BIGINT AS engagement_total, count(engagement_rate) AS rated_contents,
    coalesce(sum(reach), 0)::BIGINT AS reach, avg(engagement_rate) AS mean_rate,
    100 * sum(engagement_total) FILTER (engagement_rate IS NOT NULL) / nullif(sum(reach), 0) AS pooled_rate
FROM period_content
GROUP BY CUBE (account_name, platform, content_format)
HAVING count(*) > 0
