-- needs: ranked_content
SELECT * EXCLUDE (overall_rank, account_rank)
FROM ranked_content
WHERE account_rank <= 3
ORDER BY account_name NULLS LAST, account_rank
