-- needs: delivered_cells
PIVOT (SELECT * EXCLUDE (table_name) FROM delivered_cells WHERE table_name = 'instagram_media_insights')
ON column_name IN (
    'content_source', 'id', 'likes', 'reach', 'saved', 'views', 'shares', 'follows', 'comments', 'replies',
    'profile_visits', 'total_interactions'
)
USING max(value)
