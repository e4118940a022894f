-- uses: signed_lines
SELECT ledger_id, code_combination_id, count(*) AS line_estimate,
    (sum(count(*)) OVER (PARTITION BY ledger_id))::BIGINT AS ledger_lines
FROM signed_lines
WHERE status = 'P'
GROUP BY 1, 2
QUALIFY line_estimate * 100 >= ledger_lines
