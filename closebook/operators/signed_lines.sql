-- Journal lines with their header and their signed amounts.
SELECT *,
    coalesce(accounted_dr, 0) - coalesce(accounted_cr, 0) AS amount,
    coalesce(entered_dr, 0) - coalesce(entered_cr, 0) AS entered
FROM journal_lines
JOIN journal_headers USING (je_header_id)
