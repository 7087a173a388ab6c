-- needs: period_content, metric_history
SELECT content.platform, content.content_id, account_name, valid_from AS known_since, history.reach AS early_reach,
    content.reach AS latest_reach, history.reach / nullif(content.reach, 0) AS early_share
FROM period_content AS content ASOF LEFT JOIN metric_history AS history
    ON content.platform = history.platform AND content.content_id = history.content_id
    AND published_at + INTERVAL 72 HOUR >= valid_from
