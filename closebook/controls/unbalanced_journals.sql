SELECT je_header_id, ledger_id, period_name, batch_name, count(je_line_num) AS line_count,
    sum(coalesce(accounted_dr, 0) - coalesce(accounted_cr, 0)) AS accounted_difference,
    sum(coalesce(entered_dr, 0) - coalesce(entered_cr, 0)) AS entered_difference,
    CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN accounted_difference <> 0 THEN 'accounted'
        WHEN entered_difference <> 0 THEN 'entered'
    END AS problem
FROM journal_headers
LEFT JOIN journal_lines USING (je_header_id)
GROUP BY 1, 2, 3, 4
HAVING problem IS NOT NULL
