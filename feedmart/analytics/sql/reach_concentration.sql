-- needs: period_content
SELECT platform, account_name, count(*) AS contents, total::BIGINT AS total_reach,
    arg_min(content_id, position) AS top_content_id, max(reach) / total AS top_share,
    min(position) FILTER (5 * so_far >= 4 * total) AS contents_for_80_pct
FROM (
    SELECT *, row_number() OVER largest_first AS position, sum(reach) OVER largest_first AS so_far,
        sum(reach) OVER (PARTITION BY platform, account_name) AS total
    FROM period_content
    WHERE account_name IS NOT NULL AND reach > 0
    WINDOW largest_first AS (PARTITION BY platform, account_name ORDER BY reach DESC, content_id)
)
GROUP BY platform, account_name, total
