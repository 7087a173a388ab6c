-- needs: period_content
WITH terms AS (
    SELECT content.*, coalesce(total_interactions, if(platform = 'tiktok', engagement_total, NULL)) AS settled,
        [likes, comments, shares, saves_or_favorites, profile_visits_or_profile_views, new_followers_or_follows]
            AS parts
    FROM unified_content AS content SEMI JOIN period_content USING (platform, content_id)
), rates AS (
    SELECT terms.platform, account_name, engagement_rate AS standard,
        100 * coalesce(settled, if(list_count(parts) = 6, list_sum(parts) + insights.shares, NULL), 0)
            / nullif(terms.reach, 0) AS with_shares,
        100 * coalesce(terms.total_interactions, list_sum(parts), 0) / nullif(terms.reach, 0) AS null_as_zero,
        100 * engagement_total / nullif(terms.views, 0) AS per_view
    FROM terms LEFT JOIN stage_instagram_insights AS insights USING (platform, content_id)
)
SELECT platform, account_name, variant, count(rate) AS rated_contents, avg(rate) AS mean_rate
FROM rates UNPIVOT INCLUDE NULLS (rate FOR variant IN (standard, with_shares, null_as_zero, per_view))
GROUP BY ALL
