-- uses: accounts_in_scope
SELECT config_id, code_combination_id,
    coalesce(array_to_string([coalesce(e.segment_label, '') FOR e IN shown], '|'), '') AS labels, segments
FROM accounts_in_scope
