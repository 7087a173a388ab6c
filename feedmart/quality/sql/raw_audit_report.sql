-- needs: audit_dates, audit_blank_keys, audit_invalid_sentiment, audit_orphans, audit_duplicate_keys
WITH tables(table_name, key_column, link_column, time_column) AS (
    VALUES ('instagram_media', 'id', NULL, 'timestamp'),
        ('instagram_media_insights', 'id', 'id', NULL),
        ('tiktok_posts', 'item_id', NULL, 'create_time'),
        ('instagram_comments', 'comment_id', 'post_id', 'comment_timestamp'),
        ('tiktok_comments', 'comment_id', 'post_id', 'comment_timestamp')
), checks AS (
    SELECT DISTINCT check_name, table_name, column_name, severity
    FROM tables, LATERAL (
        VALUES ('blank_key', key_column, 'error'),
            ('blank_key', link_column, 'error'),
            ('invalid_sentiment', if(key_column = 'comment_id', 'predicted_sentiment', NULL), 'error'),
            ('duplicate_key', key_column, 'warning'),
            ('orphan', link_column, 'warning'),
            ('date_format', time_column, 'warning'),
            ('out_of_period', time_column, 'warning')
    ) AS kinds(check_name, column_name, severity)
    WHERE column_name IS NOT NULL
), findings AS (
    SELECT check_name, table_name, column_name FROM audit_dates
    UNION ALL SELECT 'blank_key', table_name, column_name FROM audit_blank_keys
    UNION ALL SELECT 'invalid_sentiment', table_name, column_name FROM audit_invalid_sentiment
    UNION ALL SELECT 'orphan', table_name, column_name FROM audit_orphans
    UNION ALL SELECT 'duplicate_key', table_name, key_column FROM audit_duplicate_keys JOIN tables USING (table_name)
), counted AS (
    SELECT checks.*, count(findings.check_name) AS violations
    FROM checks LEFT JOIN findings USING (check_name, table_name, column_name)
    GROUP BY ALL
)
SELECT *, bool_and(severity = 'warning' OR violations = 0) OVER () AS audit_passed FROM counted
