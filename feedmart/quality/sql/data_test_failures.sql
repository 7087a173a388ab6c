-- needs: content_with_sentiment, staged_orphans, confidence_out_of_range, negative_metrics
WITH models(layer, model, required, unique_column, platforms) AS (
    VALUES ('staging', 'stg_instagram__media', 'account_name published_at', 'content_id', 'instagram'),
        ('staging', 'stg_instagram__insights', NULL, 'content_id', 'instagram'),
        ('staging', 'stg_tiktok__posts', 'account_name published_at content_format', 'content_id', 'tiktok'),
        ('staging', 'stg_instagram__comments', 'comment_id comment_timestamp sentiment', 'comment_id', 'instagram'),
        ('staging', 'stg_tiktok__comments', 'comment_id comment_timestamp sentiment', 'comment_id', 'tiktok'),
        ('intermediate', 'int_instagram__content_metrics', 'account_name published_at', 'content_id', NULL),
        ('intermediate', 'int_tiktok__content_metrics', 'account_name published_at', 'content_id', NULL),
        ('intermediate', 'int_content__unified', 'account_name published_at engagement_total', NULL,
            'instagram tiktok'),
        ('intermediate', 'int_comments__unified', 'comment_id comment_timestamp sentiment', 'comment_id',
            'instagram tiktok'),
        ('marts', 'mart_content_performance', 'account_name published_at publish_date weekday engagement_total',
            'content_id', 'instagram tiktok'),
        ('marts', 'mart_comment_sentiment', 'comment_id comment_timestamp sentiment', 'comment_id', 'instagram tiktok'),
        ('marts', 'mart_content_with_sentiment', 'account_name content_format total_comments_with_sentiment',
            'content_id', 'instagram tiktok')
), model_rows AS (
    SELECT 'stg_instagram__media' AS model, * FROM stage_instagram_media
    UNION ALL BY NAME SELECT 'stg_instagram__insights' AS model, * FROM stage_instagram_insights
    UNION ALL BY NAME SELECT unnest(['stg_tiktok__posts', 'int_tiktok__content_metrics']) AS model, *
        FROM stage_tiktok_posts
    UNION ALL BY NAME SELECT 'int_instagram__content_metrics' AS model, * FROM instagram_content_metrics
    UNION ALL BY NAME SELECT 'int_content__unified' AS model, * FROM unified_content
    UNION ALL BY NAME SELECT 'mart_content_performance' AS model, * FROM content_performance
    UNION ALL BY NAME SELECT 'mart_content_with_sentiment' AS model, * FROM content_with_sentiment
    UNION ALL BY NAME
    SELECT unnest(['stg_' || platform || '__comments', 'int_comments__unified', 'mart_comment_sentiment']) AS model, *
    FROM comment_sentiment
), value_counts AS (
    SELECT model, column_name, value, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM model_rows)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    GROUP BY ALL
), tests AS (
    SELECT layer, model, 'not_null' AS test,
        unnest(split(concat_ws(' ', 'platform content_id', required), ' ')) AS column_name, NULL AS accepted
    FROM models
    UNION ALL SELECT layer, model, 'unique', unique_column, NULL FROM models WHERE unique_column IS NOT NULL
    UNION ALL SELECT layer, model, 'accepted_values', 'platform', platforms FROM models WHERE platforms IS NOT NULL
    UNION ALL SELECT layer, model, 'accepted_values', 'sentiment', 'positivo neutro negativo'
        FROM models WHERE unique_column = 'comment_id'
    UNION ALL SELECT 'staging', 'stg_tiktok__posts', 'accepted_values', 'content_format', 'VIDEO'
), results AS (
    SELECT layer, model, test, column_name, coalesce(sum(CASE test
        WHEN 'not_null' THEN if(value IS NULL, n, 0)
        WHEN 'unique' THEN (value IS NOT NULL AND n > 1)::INT
        ELSE (NOT list_contains(split(accepted, ' '), value))::INT
    END), 0)::BIGINT AS failures
    FROM tests LEFT JOIN value_counts USING (model, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT layer, model, 'relationships', 'content_id', count(record_id)
    FROM models LEFT JOIN staged_orphans USING (model)
    WHERE regexp_full_match(model, 'stg.*(insights|comments)')
    GROUP BY layer, model
    UNION ALL SELECT 'staging', 'all', 'confidence_out_of_range', 'all', count(*) FROM confidence_out_of_range
    UNION ALL SELECT 'staging', 'all', 'negative_metrics', 'all', count(*) FROM negative_metrics
)
SELECT * FROM results
