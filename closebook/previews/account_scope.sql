-- uses: segment_rules
SELECT config_id, rule_no, code_combination_id, concatenated_segments
FROM segment_rules
JOIN (
    SELECT *, unnest(range(1, 10)) AS segment_no, coalesce(unnest(list_value(*COLUMNS('^segment\d$'))), '0') AS value
    FROM accounts
) USING (chart_of_accounts_id, segment_no)
WHERE value BETWEEN coalesce(low, value) AND coalesce(high, value)
    AND NOT list_contains(string_split(coalesce(excluded, '*'), ','), value)
    AND (balance_sheet_only IS DISTINCT FROM 'Y' OR account_type IN ('A', 'L', 'O'))
GROUP BY config_id, rule_no, code_combination_id, concatenated_segments
HAVING count(*) = 9
