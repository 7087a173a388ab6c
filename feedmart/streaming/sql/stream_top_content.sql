-- needs: ranked_content
SELECT account_name, account_rank AS position, platform, content_id, engagement_rate
FROM ranked_content
WHERE account_rank <= 3
