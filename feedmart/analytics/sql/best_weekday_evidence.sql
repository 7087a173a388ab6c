-- needs: best_weekday
WITH sides AS (
    SELECT best.account_name, best.weekday,
        if(content.weekday = best.weekday, engagement_rate, NULL) AS best_rate,
        if(content.weekday = best.weekday, NULL, engagement_rate) AS other_rate
    FROM period_content AS content
        JOIN best_weekday AS best ON content.account_name IS NOT DISTINCT FROM best.account_name
), compared AS (
    SELECT account_name, weekday, count(best_rate) AS best_contents, avg(best_rate) AS best_mean,
        count(other_rate) AS other_contents, avg(other_rate) AS other_mean,
        sqrt(var_samp(best_rate) / count(best_rate) + var_samp(other_rate) / count(other_rate)) AS error
    FROM sides
    GROUP BY ALL
)
SELECT * EXCLUDE (error), if(error < 1e-9, 0, error) AS standard_error,
    coalesce(standard_error > 0 AND best_mean - other_mean > 2 * standard_error, false) AS clear_lead
FROM compared
