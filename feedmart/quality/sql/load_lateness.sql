-- needs: media_versions, post_versions, comment_versions
WITH arrivals AS (
    SELECT DISTINCT ON (table_name, id) table_name, date_trunc('month', timezone('UTC', loaded_at))::DATE AS load_month,
        (epoch_us(loaded_at) - epoch_us(happened_at)) / 3600e6 AS lag
    FROM (
        SELECT 'instagram_media', content_id, published_at, loaded_at, row_id FROM media_versions
        UNION ALL SELECT 'tiktok_posts', content_id, published_at, loaded_at, row_id FROM post_versions
        UNION ALL SELECT platform || '_comments', comment_id, comment_timestamp, loaded_at, row_id FROM comment_versions
    ) AS versions(table_name, id, happened_at, loaded_at, row_id)
    ORDER BY loaded_at, row_id
)
SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag_hours,
    lags[(99 * len(lags) + 99) // 100] AS p99_lag_hours
FROM (
    SELECT table_name, load_month, count(*) AS arrivals, count(*) - count(lag) AS undated,
        count(*) FILTER (lag < 0) AS future_dated, count(*) FILTER (lag > 72) AS late,
        list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM arrivals
    GROUP BY ALL
)
