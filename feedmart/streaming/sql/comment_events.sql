-- needs: comment_versions
SELECT DISTINCT ON (platform, comment_id, comment_timestamp) *,
    timezone('UTC', date_trunc('hour', timezone('UTC', comment_timestamp))) AS hour_start
FROM comment_versions
WHERE content_id IS NOT NULL AND loaded_at BETWEEN comment_timestamp AND comment_timestamp + INTERVAL 72 HOUR
ORDER BY loaded_at, row_id
