-- uses: segment_rules
SELECT config_id, segment_no, count(*)::INT AS rule_count,
    string_agg(concat(rule_name, '(', low, '-', high, '-', excluded, ')'), chr(13) ORDER BY rule_no) AS summary
FROM segment_rules
GROUP BY ALL
