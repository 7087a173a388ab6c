-- needs: insight_versions
SELECT DISTINCT ON (content_id) * EXCLUDE (loaded_at, row_id) FROM insight_versions ORDER BY loaded_at DESC, row_id DESC
