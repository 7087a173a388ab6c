-- needs: content_at_cutoff, comments_at_cutoff, content_performance, comment_sentiment
WITH content AS (
    SELECT side, platform, content_id, account_name, content_format,
        dayofweek(timezone('UTC', published_at)) AS weekday, 100 * engagement_total / nullif(reach, 0) AS rate
    FROM (
        SELECT 'earlier' AS side, * FROM content_at_cutoff
        UNION ALL BY NAME SELECT 'current' AS side, * FROM content_performance
    )
    WHERE published_at >= '2025-03-01 00:00:00+00' AND published_at < '2026-01-01 00:00:00+00'
), choices AS (
    SELECT side, 'best_weekday' AS report, account_name,
        ['domingo', 'segunda-feira', 'terca-feira', 'quarta-feira', 'quinta-feira', 'sexta-feira', 'sabado']
            [weekday + 1] AS answer,
        avg(rate)::DECIMAL(38, 9)::DOUBLE AS score, weekday::VARCHAR AS on_tie
    FROM content WHERE rate IS NOT NULL GROUP BY side, account_name, weekday
    UNION ALL
    SELECT side, 'best_format', account_name, content_format, avg(rate)::DECIMAL(38, 9)::DOUBLE, content_format
    FROM content WHERE rate IS NOT NULL GROUP BY side, account_name, content_format
    UNION ALL
    SELECT side, 'most_negative_platform', account_name, platform,
        count(*) FILTER (sentiment = 'negativo') / count(*), platform
    FROM content JOIN (
        SELECT 'earlier' AS side, * FROM comments_at_cutoff UNION ALL SELECT 'current', * FROM comment_sentiment
    ) USING (side, platform, content_id)
    GROUP BY side, account_name, platform
), answers AS (
    SELECT DISTINCT ON (side, report, account_name) * FROM choices ORDER BY score DESC, on_tie NULLS LAST
)
SELECT report, account_name,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'current' THEN 'new' ELSE 'withdrawn' END AS change,
    min(answer) FILTER (side = 'earlier') AS earlier_answer, min(answer) FILTER (side = 'current') AS current_answer
FROM answers
GROUP BY report, account_name
HAVING count(*) = 1 OR earlier_answer IS DISTINCT FROM current_answer
