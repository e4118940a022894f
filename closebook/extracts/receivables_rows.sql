-- uses: valid_requests, accounts_in_scope
-- Balances twice over: per instalment, and once per invoice with the ledger-currency amount as local.
WITH instalments AS (
    SELECT config_id, customer_trx_id, invoice_currency_code AS ccy3
    FROM valid_requests
    JOIN ar_records ON gl_date BETWEEN TIMESTAMP '1950-01-01' AND periodenddate::TIMESTAMP
    WHERE config_type = 'AR' AND record_type = 'SCHEDULE' AND customer_id IS NOT NULL
),
counted AS (
    SELECT *, false AS once FROM instalments
    UNION ALL
    SELECT config_id, customer_trx_id, min(ccy3), true FROM instalments GROUP BY 1, 2
),
totals AS (
    SELECT config_id, once, raw_key, key_values, segments, natural_account, accountdescription, ccy3,
        sum(if(once, acctd_amount, amount)) AS booked, sum(if(once, amount, acctd_amount)) AS entered
    FROM counted
    JOIN ar_records USING (customer_trx_id)
    JOIN accounts_in_scope a USING (config_id, code_combination_id)
    JOIN valid_requests r USING (config_id)
    WHERE record_type = 'DISTRIBUTION' AND account_class IN ('REV', 'TAX', 'ROUND', 'SUSPENSE', 'FREIGHT')
        AND a.chart_of_accounts_id = r.chart_of_accounts_id AND a.chart_of_accounts_id = ledger_chart_id
    GROUP BY ALL
)
SELECT config_id, segments, ledger_id AS ledger, accountdescription, fiscalyear, period, periodenddate,
    ccy1, round(booked * rate, 2)::DECIMAL(18, 2) AS ccy1amt,
    ccy2, round(booked, 2)::DECIMAL(18, 2) AS ccy2amt,
    ccy3, round(entered, 2)::DECIMAL(18, 2) AS ccy3amt, key_values, once
FROM totals
JOIN valid_requests USING (config_id)
WHERE entered <> 0
