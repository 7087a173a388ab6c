-- needs: raw_rows
WITH named AS (
    SELECT table_name, parent_table, trim(link, ' ') AS content_id, min(loaded_at) AS named_at
    FROM raw_rows
    GROUP BY ALL
), arrived AS (
    SELECT table_name AS parent_table, trim(key_value, ' ') AS content_id, min(loaded_at) AS arrived_at
    FROM raw_rows
    GROUP BY ALL
), waits AS (
    SELECT *, if(arrived_at > named_at, (epoch_us(arrived_at) - epoch_us(named_at)) / 3600e6, NULL) AS hours
    FROM named LEFT JOIN arrived USING (parent_table, content_id)
    WHERE content_id <> ''
)
SELECT table_name, count(*) AS contents, count(*) - count(arrived_at) AS never_arrived, count(hours) AS arrived_later,
    avg(hours) AS mean_wait_hours, max(hours) AS max_wait_hours
FROM waits
GROUP BY ALL
