-- uses: valid_requests, signed_lines, accounts_in_scope
SELECT config_id, fiscalyear, period_name,
    (
        SELECT max(posted_date)
        FROM signed_lines l
        JOIN accounts_in_scope a USING (code_combination_id)
        WHERE a.config_id = r.config_id AND l.ledger_id = r.ledger_id AND l.period_name = r.period_name AND status = 'P'
    ) AS high_mark
FROM valid_requests r
WHERE config_type = 'GLTRANS'
