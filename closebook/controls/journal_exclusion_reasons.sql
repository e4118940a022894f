-- uses: valid_requests, signed_lines, accounts_in_scope
SELECT r.config_id,
    CASE
        WHEN NOT coalesce(status = 'P' AND posted_date > TIMESTAMP '1900-01-01', false) THEN 'not_posted'
        WHEN actual_flag <> 'A' THEN 'not_actual'
        WHEN batch_name IS NULL THEN 'no_batch'
        WHEN a.code_combination_id IS NULL THEN 'no_account'
        WHEN a.enabled_flag IS DISTINCT FROM 'Y' THEN 'disabled_account'
        WHEN s.config_id IS NULL THEN 'out_of_scope'
        ELSE 'extracted'
    END AS reason,
    count(*) AS line_count, sum(coalesce(accounted_dr, 0)) AS debit, sum(coalesce(accounted_cr, 0)) AS credit
FROM valid_requests r
JOIN signed_lines l USING (ledger_id, period_name)
LEFT JOIN accounts a ON a.code_combination_id = l.code_combination_id
LEFT JOIN accounts_in_scope s ON s.config_id = r.config_id AND s.code_combination_id = l.code_combination_id
WHERE config_type = 'GLTRANS'
GROUP BY ALL
