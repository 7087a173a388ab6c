-- needs: elt_full_run, build_marts
WITH outputs AS (
    SELECT report AS task, count(*) AS output_rows FROM elt_full_run GROUP BY ALL
    UNION ALL SELECT 'ingest', sum(loaded_rows) FROM (SELECT DISTINCT table_name, loaded_rows FROM ingest_csv_exports)
    UNION ALL SELECT 'build', sum(row_count) FROM build_marts
    UNION ALL SELECT 'test', count(*) FROM quality_gate
), tasks AS (
    SELECT unnest(range(1, 9))::INT AS position, unnest([
        'ingest', 'build', 'test', 'best_weekday', 'most_negative_platform', 'top_content',
        'top_content_per_account', 'best_format'
    ]) AS task, (SELECT bool_and(passed) FROM quality_gate) AS passed
)
SELECT task, position,
    CASE WHEN passed OR position < 3 THEN 'success' WHEN task = 'test' THEN 'failed' ELSE 'skipped' END AS status,
    CASE WHEN task = 'build' THEN 2 WHEN status = 'skipped' THEN 0 ELSE 1 END AS starts,
    if(status = 'skipped', NULL, coalesce(output_rows, 0))::BIGINT AS output_rows
FROM tasks LEFT JOIN outputs USING (task)
