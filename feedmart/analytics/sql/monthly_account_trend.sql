-- needs: period_content
WITH grid AS (
    SELECT DISTINCT account_name, month::DATE AS publish_month
    FROM period_content, range(DATE '2025-03-01', DATE '2026-04-01', INTERVAL 1 MONTH) AS months(month)
    WHERE account_name IS NOT NULL
), monthly AS (
    SELECT account_name, publish_month, count(content_id) AS contents, coalesce(sum(reach), 0)::BIGINT AS reach,
        avg(engagement_rate) AS mean_rate
    FROM grid LEFT JOIN period_content USING (account_name, publish_month)
    GROUP BY ALL
)
SELECT account_name, publish_month, contents, reach, (sum(reach) OVER months)::BIGINT AS cumulative_reach, mean_rate,
    lag(mean_rate) OVER months AS previous_mean_rate,
    rank() OVER (PARTITION BY publish_month ORDER BY reach DESC) AS reach_rank
FROM monthly
WINDOW months AS (PARTITION BY account_name ORDER BY publish_month)
