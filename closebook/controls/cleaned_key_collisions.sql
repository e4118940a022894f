-- uses: accounts_in_scope
SELECT config_id, segments, count(DISTINCT raw_key) AS raw_key_count, count(*) AS account_count,
    min(code_combination_id) AS first_account_id
FROM accounts_in_scope
GROUP BY ALL
HAVING raw_key_count > 1
