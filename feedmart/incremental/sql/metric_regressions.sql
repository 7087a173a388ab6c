-- needs: metric_history
SELECT platform, content_id, valid_from AS loaded_at, metric,
    lag(value) OVER (PARTITION BY platform, content_id, metric ORDER BY version) AS previous_value, value
FROM metric_history UNPIVOT INCLUDE NULLS (value FOR metric IN (likes, reach, views))
QUALIFY value < previous_value
