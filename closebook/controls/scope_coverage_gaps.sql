-- uses: valid_requests, account_period_totals, accounts_in_scope
WITH requests AS (
    SELECT config_id, ledger_id, period_name FROM valid_requests WHERE config_type = 'GLBAL'
)
SELECT ledger_id, period_name, code_combination_id, concatenated_segments, account_type, closing AS local_balance,
    config_count
FROM (SELECT ledger_id, period_name, count(*) AS config_count FROM requests GROUP BY ALL)
JOIN account_period_totals USING (ledger_id, period_name)
JOIN accounts USING (code_combination_id)
ANTI JOIN (
    SELECT ledger_id, period_name, code_combination_id FROM requests JOIN accounts_in_scope USING (config_id)
) USING (ledger_id, period_name, code_combination_id)
WHERE closing <> 0
