-- Every readable time text in the raw tables with the instant that it stands for.
WITH texts AS (
    SELECT trim("timestamp", ' ') AS text FROM instagram_media
    UNION SELECT trim(comment_timestamp, ' ') FROM instagram_comments
    UNION SELECT trim(comment_timestamp, ' ') FROM tiktok_comments
), parts AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\d)(?:[ T](\d\d:[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?: UTC|Z|([+-])(\d\d)(?::([0-5]\d))?)?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM texts
), typed AS (
    SELECT text,
        try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP) AS wall_clock,
        if(part.sign = '-', -1, 1)
            * (60 * coalesce(try_cast(part.hours AS INT), 0) + coalesce(try_cast(part.minutes AS INT), 0)) AS ahead
    FROM parts
    WHERE part.clock < '24'
)
SELECT text, timezone('UTC', wall_clock - to_minutes(ahead)) AS instant
FROM typed
WHERE year(wall_clock) BETWEEN 1900 AND 2999 AND abs(ahead) <= 18 * 60
