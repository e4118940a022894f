-- uses: signed_lines
SELECT ledger_id, code_combination_id, upper(trim(invoice_identifier, ' ')) AS reference, count(*) AS line_count,
    sum(amount) AS open_amount, min(default_effective_date) AS first_day, max(default_effective_date) AS last_day,
    CASE WHEN sum(amount) = 0 THEN 'cleared' WHEN min(amount) < 0 AND max(amount) > 0 THEN 'partial' ELSE 'open' END
        AS match_status
FROM signed_lines
WHERE status = 'P' AND actual_flag = 'A' AND reference <> ''
GROUP BY 1, 2, 3
