-- needs: period_content
WITH steps AS (
    SELECT platform, account_name, publish_date, publish_date - lag(publish_date) OVER timeline AS days_since,
        (epoch_us(published_at) - epoch_us(lag(published_at) OVER timeline)) / 3600e6 AS gap,
        publish_date - (dense_rank() OVER (PARTITION BY platform, account_name ORDER BY publish_date))::INT AS streak
    FROM period_content
    WHERE account_name IS NOT NULL
    WINDOW timeline AS (PARTITION BY platform, account_name ORDER BY published_at)
)
SELECT platform, account_name, count(*) AS contents, count(DISTINCT publish_date) AS active_days,
    max(streak_days) AS longest_streak_days, greatest(max(days_since) - 1, 0) AS longest_silence_days,
    median(gap) AS median_gap_hours
FROM (
    SELECT *, count(DISTINCT publish_date) OVER (PARTITION BY platform, account_name, streak) AS streak_days FROM steps
)
GROUP BY ALL
