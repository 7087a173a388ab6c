-- needs: period_content
SELECT account_name, content_format, media_type, count(*) AS contents, sum(reach)::BIGINT AS reach,
    weighted_avg(1000 * saved / reach, if(saved >= 0, reach, NULL)) AS saves_per_1000,
    weighted_avg(1000 * shares / reach, if(shares >= 0, reach, NULL)) AS shares_per_1000,
    weighted_avg(1000 * replies / reach, if(replies >= 0, reach, NULL)) AS replies_per_1000,
    weighted_avg(1000 * follows / reach, if(follows >= 0, reach, NULL)) AS follows_per_1000
FROM instagram_content_metrics SEMI JOIN period_content USING (platform, content_id)
WHERE account_name IS NOT NULL AND reach > 0
GROUP BY ALL
