-- needs: comment_sentiment
SELECT *, timezone('UTC', comment_timestamp)::DATE AS comment_date,
    date_trunc('month', comment_date)::DATE AS comment_month,
    comment_date BETWEEN '2025-03-01' AND '2026-03-31' AS in_period,
    (sentiment IS NOT DISTINCT FROM 'negativo')::INT AS negative
FROM comment_sentiment
WHERE comment_timestamp IS NOT NULL
