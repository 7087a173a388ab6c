-- needs: period_content
SELECT DISTINCT ON (account_name) account_name,
    ['domingo', 'segunda-feira', 'terca-feira', 'quarta-feira', 'quinta-feira', 'sexta-feira', 'sabado'][weekday + 1]
        AS weekday_name,
    weekday, round(mean, 2)::DOUBLE AS avg_engagement_rate
FROM (SELECT account_name, weekday, avg(engagement_rate)::DECIMAL(38, 9) AS mean FROM period_content GROUP BY ALL)
WHERE mean IS NOT NULL
ORDER BY account_name NULLS LAST, mean DESC, weekday
