-- needs: period_content
SELECT platform, content_id, account_name, content_format, published_at, engagement_total, reach,
    sign(engagement_rate) * ((20000 * abs(engagement_total)::HUGEINT + abs(reach)) // (2 * abs(reach))) / 100
        AS engagement_rate,
    overall_rank,
    row_number() OVER (PARTITION BY account_name ORDER BY overall_rank)::INT AS account_rank
FROM (
    SELECT *, row_number() OVER (ORDER BY engagement_total / reach DESC, published_at DESC, platform, content_id)::INT
        AS overall_rank
    FROM period_content
    WHERE engagement_rate IS NOT NULL
)
