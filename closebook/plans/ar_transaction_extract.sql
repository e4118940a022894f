-- uses: valid_requests, accounts_in_scope
WITH invoices AS (
    SELECT customer_trx_id, gl_date::DATE AS postingdate, customer_id AS customer, invoice_currency_code AS ccy3
    FROM ar_records
    WHERE record_type = 'SCHEDULE' AND customer_id IS NOT NULL AND gl_date >= TIMESTAMP '1950-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY customer_trx_id ORDER BY gl_date, customer_id, invoice_currency_code NULLS FIRST
    ) = 1
)
SELECT config_id, code_combination_id, segments, ledger_id AS ledger, accountdescription, periodenddate, postingdate,
    customer_trx_id AS documentnumber, customer, account_class AS accountclass,
    ccy1, round(coalesce(acctd_amount, 0) * rate, 2)::DECIMAL(18, 2) AS ccy1amt,
    ccy2, round(coalesce(acctd_amount, 0), 2)::DECIMAL(18, 2) AS ccy2amt,
    ccy3, round(coalesce(amount, 0), 2)::DECIMAL(18, 2) AS ccy3amt
FROM valid_requests
JOIN ledger_periods USING (ledger_id, period_name)
JOIN ar_records USING (ledger_id)
JOIN invoices USING (customer_trx_id)
JOIN accounts_in_scope USING (config_id, code_combination_id)
WHERE config_type = 'AR' AND record_type = 'DISTRIBUTION' AND postingdate BETWEEN start_date AND end_date
    AND account_class IN ('REV', 'TAX', 'ROUND', 'SUSPENSE', 'FREIGHT')
