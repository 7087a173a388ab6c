-- needs: media_versions
SELECT DISTINCT ON (content_id) * EXCLUDE (loaded_at, row_id) FROM media_versions ORDER BY loaded_at DESC, row_id DESC
