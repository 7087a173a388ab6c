-- needs: comment_versions
SELECT DISTINCT ON (platform, comment_id) * EXCLUDE (loaded_at, row_id)
FROM comment_versions
ORDER BY comment_timestamp DESC NULLS LAST, loaded_at DESC, row_id DESC
