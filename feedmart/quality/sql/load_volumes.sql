-- needs: raw_rows, source_columns
WITH loads AS (
    SELECT table_name, row_id, timezone('UTC', loaded_at)::DATE AS load_date FROM raw_rows
), days AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date FROM loads
), daily AS (
    SELECT table_name, load_date, count(row_id) AS row_count
    FROM (SELECT DISTINCT table_name, load_date FROM source_columns, days) LEFT JOIN loads USING (table_name, load_date)
    GROUP BY ALL
)
SELECT *,
    median(row_count) OVER (PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
        AS usual_rows,
    CASE
        WHEN coalesce(usual_rows, 0) = 0 THEN 'no_baseline'
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count < usual_rows / 4 THEN 'low'
        WHEN row_count > usual_rows * 4 THEN 'high'
        ELSE 'ok'
    END AS status
FROM daily
