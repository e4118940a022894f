-- uses: ledger_periods
SELECT h.ledger_id, h.period_name,
    CASE
        WHEN h.je_header_id IS NULL THEN 'no_header'
        WHEN g.ledger_id IS NULL THEN 'no_ledger'
        WHEN p.period_name IS NULL THEN 'no_period'
        WHEN a.code_combination_id IS NULL THEN 'no_account'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS line_count, sum(coalesce(accounted_dr, 0)) AS debit, sum(coalesce(accounted_cr, 0)) AS credit
FROM journal_lines l
LEFT JOIN journal_headers h ON h.je_header_id = l.je_header_id
LEFT JOIN ledgers g ON g.ledger_id = h.ledger_id
LEFT JOIN ledger_periods p ON p.ledger_id = h.ledger_id AND p.period_name = h.period_name
LEFT JOIN accounts a ON a.code_combination_id = l.code_combination_id
GROUP BY ALL
