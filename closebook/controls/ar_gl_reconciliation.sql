-- uses: closed_periods, account_period_totals
WITH invoices AS (
    SELECT customer_trx_id, min(gl_date)::DATE AS billed_on FROM ar_records WHERE record_type = 'SCHEDULE' GROUP BY ALL
)
SELECT s.*, -coalesce(activity, 0) AS gl_amount, subledger_amount - gl_amount AS difference
FROM (
    SELECT ledger_id, period_name, code_combination_id, sum(coalesce(acctd_amount, 0)) AS subledger_amount
    FROM ar_records
    JOIN invoices USING (customer_trx_id)
    JOIN closed_periods USING (ledger_id)
    WHERE record_type = 'DISTRIBUTION' AND account_class IN ('REV', 'TAX', 'ROUND', 'SUSPENSE', 'FREIGHT')
        AND code_combination_id IS NOT NULL AND billed_on BETWEEN start_date AND end_date
    GROUP BY ALL
) s
LEFT JOIN account_period_totals USING (ledger_id, period_name, code_combination_id)
