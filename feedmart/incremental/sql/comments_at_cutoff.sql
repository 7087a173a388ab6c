-- The comment mart as built from the loads before 2026.
-- needs: comment_versions
SELECT DISTINCT ON (platform, comment_id) * EXCLUDE (loaded_at, row_id)
FROM comment_versions
WHERE loaded_at < '2026-01-01 00:00:00+00'
ORDER BY comment_timestamp DESC NULLS LAST, loaded_at DESC, row_id DESC
