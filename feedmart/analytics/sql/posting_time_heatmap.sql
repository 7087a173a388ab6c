-- needs: period_content
SELECT DISTINCT ON (account_name, local_weekday, local_hour) account_name, local_weekday, local_hour,
    count(*) OVER cell AS contents, avg(engagement_rate) OVER cell AS mean_rate,
    avg(engagement_rate) OVER account AS account_mean_rate, count(*) OVER cell / count(*) OVER account AS content_share
FROM (
    SELECT *, timezone('UTC', published_at) - INTERVAL 3 HOUR AS wall_clock,
        dayofweek(wall_clock)::INT AS local_weekday, hour(wall_clock)::INT AS local_hour
    FROM period_content
)
WHERE account_name IS NOT NULL AND engagement_rate IS NOT NULL
WINDOW account AS (PARTITION BY account_name), cell AS (PARTITION BY account_name, local_weekday, local_hour)
