-- needs: delivered_cells
PIVOT (SELECT * EXCLUDE (table_name) FROM delivered_cells WHERE table_name = 'instagram_media')
ON column_name IN (
    'content_source', 'id', 'username', 'timestamp', 'like_count', 'media_type', 'comments_count',
    'is_comment_enabled', 'media_product_type'
)
USING max(value)
