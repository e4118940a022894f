-- uses: account_period_totals
SELECT ledger_id, period_name,
    (row_number() OVER (PARTITION BY ledger_id, period_name ORDER BY abs(activity) DESC, code_combination_id))::INT
        AS place,
    code_combination_id, concatenated_segments, opening, activity AS movement,
    activity::VARCHAR::DOUBLE / nullif(abs(opening), 0)::VARCHAR::DOUBLE AS change_ratio
FROM account_period_totals
LEFT JOIN accounts USING (code_combination_id)
WHERE activity <> 0
QUALIFY place <= 20
