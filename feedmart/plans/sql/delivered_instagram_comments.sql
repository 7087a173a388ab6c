-- needs: delivered_comments
SELECT * EXCLUDE (table_name) FROM delivered_comments WHERE table_name = 'instagram_comments'
