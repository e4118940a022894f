-- uses: closed_periods, account_period_totals
SELECT s.*, -coalesce(closing, 0) AS gl_amount, subledger_amount - gl_amount AS difference
FROM (
    SELECT ledger_id, period_name, code_combination_id,
        sum(if(gl_date::DATE <= end_date, coalesce(acctd_rounded_cr, 0) - coalesce(acctd_rounded_dr, 0), 0))
            AS subledger_amount
    FROM ap_records
    JOIN closed_periods USING (ledger_id)
    WHERE record_type = 'ENTRY' AND source_application_id = 200 AND code_combination_id IS NOT NULL
        AND gl_date IS NOT NULL
    GROUP BY ALL
) s
LEFT JOIN account_period_totals USING (ledger_id, period_name, code_combination_id)
