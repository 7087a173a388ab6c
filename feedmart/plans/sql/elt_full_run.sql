-- needs: ingest_csv_exports, quality_gate, best_weekday, most_negative_platform, ranked_content, best_format
SELECT * FROM (
    SELECT 'best_weekday' AS report, account_name, 1 AS position, weekday_name AS answer, avg_engagement_rate AS value
    FROM best_weekday
    UNION ALL SELECT 'best_format', account_name, 1, content_format, avg_engagement_rate FROM best_format
    UNION ALL SELECT 'most_negative_platform', account_name, 1, platform, negative_comment_rate
        FROM most_negative_platform
    UNION ALL SELECT 'top_content', account_name, overall_rank, content_id, engagement_rate
        FROM ranked_content WHERE overall_rank <= 10
    UNION ALL SELECT 'top_content_per_account', account_name, account_rank, content_id, engagement_rate
        FROM ranked_content WHERE account_rank <= 3
)
WHERE (SELECT bool_and(passed) FROM quality_gate)
UNION ALL
SELECT 'blocked', NULL, 1, NULL, count(*) FROM quality_gate WHERE NOT passed HAVING count(*) > 0
