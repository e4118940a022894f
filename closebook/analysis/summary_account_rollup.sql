-- uses: actual_balances, describe_accounts
WITH RECURSIVE links AS (
    SELECT DISTINCT value_set_name, flex_value, parent_flex_value
    FROM segment_values
    WHERE parent_flex_value <> flex_value
),
paths AS (
    SELECT value_set_name, [flex_value, parent_flex_value] AS path FROM links
    UNION ALL
    SELECT p.value_set_name, list_append(path, parent_flex_value)
    FROM paths p
    JOIN links l ON l.value_set_name = p.value_set_name AND l.flex_value = path[-1]
    WHERE NOT list_contains(path, parent_flex_value)
),
above AS (
    SELECT value_set_name, path[1] AS natural_account, path[-1] AS summary_value, min(len(path) - 1) AS distance
    FROM paths
    GROUP BY ALL
)
SELECT ledger_id, period_name, summary_value, sum(closing) AS local_balance,
    count(DISTINCT code_combination_id) AS account_count, max(distance)::INT AS height
FROM actual_balances
JOIN describe_accounts USING (ledger_id, code_combination_id)
JOIN natural_segments USING (ledger_id)
JOIN above USING (value_set_name, natural_account)
GROUP BY ALL
