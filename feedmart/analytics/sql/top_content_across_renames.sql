-- needs: ranked_content, renamed_accounts
SELECT ranked_content.* EXCLUDE (overall_rank, account_rank) REPLACE (current_name AS account_name)
FROM ranked_content LEFT JOIN renamed_accounts USING (account_name)
QUALIFY row_number() OVER (PARTITION BY group_name ORDER BY overall_rank) <= 3
