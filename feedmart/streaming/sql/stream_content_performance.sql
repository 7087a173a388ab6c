-- needs: content_performance
SELECT * FROM content_performance
