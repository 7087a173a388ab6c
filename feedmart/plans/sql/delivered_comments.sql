-- needs: delivered_cells
PIVOT delivered_cells
ON column_name IN (
    'social_media', 'post_id', 'comment_id', 'comment_timestamp', 'predicted_sentiment', 'confidence_sentiment'
)
USING max(value)
