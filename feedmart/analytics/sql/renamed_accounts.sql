-- needs: media_versions, post_versions
WITH RECURSIVE named AS (
    SELECT platform, content_id, account_name, loaded_at
    FROM (FROM media_versions UNION ALL BY NAME FROM post_versions)
    WHERE account_name IS NOT NULL
), links AS (
    SELECT DISTINCT one.account_name, other.account_name AS linked
    FROM named AS one JOIN named AS other USING (platform, content_id)
), reachable AS (
    FROM links
    UNION
    SELECT reachable.account_name, links.linked FROM reachable JOIN links ON reachable.linked = links.account_name
), last_loads AS (
    SELECT account_name AS linked, max(loaded_at) AS loaded_at FROM named GROUP BY ALL
)
SELECT account_name, min(linked) AS group_name, count(*) AS group_size,
    first(linked ORDER BY loaded_at DESC, linked) AS current_name
FROM reachable JOIN last_loads USING (linked)
GROUP BY ALL
