-- uses: natural_segments, value_descriptions
WITH located AS (
    SELECT l.ledger_id, a.code_combination_id, n.segment_position, n.value_set_name,
        [segment1, segment2, segment3, segment4, segment5, segment6, segment7, segment8, segment9][n.segment_position]
            AS natural_account
    FROM ledgers l
    JOIN accounts a USING (chart_of_accounts_id)
    LEFT JOIN natural_segments n USING (ledger_id)
)
SELECT ledger_id, code_combination_id, segment_position, natural_account, accountdescription
FROM located a
LEFT JOIN value_descriptions d ON d.value_set_name = a.value_set_name AND d.flex_value = a.natural_account
