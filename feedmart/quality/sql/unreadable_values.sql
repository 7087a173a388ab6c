-- needs: raw_cells, readable_times
SELECT table_name, row_id, column_name,
    CASE
        WHEN column_name LIKE '%timestamp' THEN 'time'
        WHEN column_name = 'create_time' THEN 'epoch'
        WHEN column_name IN (
            'average_time_watched', 'full_video_watched_rate', 'video_duration', 'confidence_sentiment'
        ) THEN 'number'
        WHEN NOT regexp_matches(column_name, '(id|source|username|type|enabled|media|sentiment)$') THEN 'count'
    END AS kind,
    raw_value
FROM (SELECT *, trim(raw_value, ' ') AS text FROM raw_cells) LEFT JOIN readable_times USING (text)
WHERE text <> '' AND NOT CASE kind
    WHEN 'time' THEN instant IS NOT NULL
    WHEN 'epoch' THEN regexp_full_match(text, '\d{1,10}(\.\d{1,6})?')
    WHEN 'count' THEN regexp_full_match(text, '[+-]?\d{1,15}')
    WHEN 'number' THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
END
