-- needs: unified_content
SELECT platform, content_id, account_name, content_format,
    string_agg(term, ', ' ORDER BY position) FILTER (value IS NULL) AS unknown_terms,
    coalesce(sum(value), 0)::BIGINT AS known_total, 100 * known_total / any_value(reach) AS known_rate
FROM (
    SELECT *, unnest(range(6)) AS position,
        unnest(['likes', 'comments', 'shares', 'saves_or_favorites', 'profile_visits_or_profile_views',
            'new_followers_or_follows']) AS term,
        unnest([likes, comments, shares, saves_or_favorites, profile_visits_or_profile_views,
            new_followers_or_follows]) AS value
    FROM unified_content
    WHERE total_interactions IS NULL AND reach <> 0
        AND published_at >= '2025-03-01 00:00:00+00' AND published_at < '2026-04-01 00:00:00+00'
)
GROUP BY platform, content_id, account_name, content_format
HAVING count(value) < 6
