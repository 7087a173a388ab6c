-- From here on, the names of the raw tables stand for the delivered rows.
-- needs: delivered_media AS instagram_media, delivered_insights AS instagram_media_insights
-- needs: delivered_posts AS tiktok_posts, delivered_instagram_comments AS instagram_comments
-- needs: delivered_tiktok_comments AS tiktok_comments, source_columns, raw_cells
SELECT table_name, column_name, count(row_id) AS loaded_rows, count(nullif(raw_value, '')) AS filled_values,
    coalesce(sum(length(raw_value)), 0)::BIGINT AS characters
FROM source_columns LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY ALL
