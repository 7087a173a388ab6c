-- needs: raw_rows, comment_versions
WITH placed AS (
    SELECT table_name, raw_rows.loaded_at, nullif(trim(key_value, ' '), '') AS clean_key,
        raw_rows.loaded_at < '2026-01-01 00:00:00+00' AS is_old, comment_versions.comment_timestamp, raw_rows.row_id
    FROM raw_rows LEFT JOIN comment_versions
        ON table_name = comment_versions.platform || '_comments' AND raw_rows.row_id = comment_versions.row_id
), judged AS (
    SELECT *, NOT is_old OR (clean_key IS NOT NULL AND row_number() OVER (
        PARTITION BY table_name, clean_key, is_old ORDER BY comment_timestamp DESC NULLS LAST, loaded_at DESC, row_id DESC
    ) = 1) AS kept
    FROM placed
)
SELECT table_name, date_trunc('month', loaded_at AT TIME ZONE 'UTC')::DATE AS load_month,
    count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept AND clean_key IS NOT NULL) AS superseded_rows,
    count(*) FILTER (NOT kept AND clean_key IS NULL) AS blank_key_rows
FROM judged
GROUP BY ALL
