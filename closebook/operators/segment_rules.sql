-- One row per config, rule and segment.
SELECT config_id, chart_of_accounts_id, balance_sheet_only, rule_no, rule_name, unnest(range(1, 10))::INT AS segment_no,
    unnest(list_value(*COLUMNS('segment\d_from'))) AS low,
    unnest(list_value(*COLUMNS('segment\d_to'))) AS high,
    unnest(list_value(*COLUMNS('segment\d_exclude'))) AS excluded
FROM (
    SELECT config_id, chart_of_accounts_id, balance_sheet_only, generate_subscripts(rules, 1)::INT AS rule_no,
        unnest(rules, recursive := true)
    FROM extract_configs
)
