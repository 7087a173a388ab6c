-- needs: ranked_content
SELECT * EXCLUDE (overall_rank, account_rank) FROM ranked_content WHERE overall_rank <= 10 ORDER BY overall_rank
