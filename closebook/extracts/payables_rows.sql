-- uses: valid_requests, accounts_in_scope, payables_definitions
-- Balances from entries and from open items, told apart by record_type.
WITH totals AS (
    SELECT r.config_id, record_type, code_combination_id, trx_currency_code AS ccy3, count(*) AS entry_count,
        sum(if(record_type = 'ENTRY', coalesce(acctd_rounded_cr, 0) - coalesce(acctd_rounded_dr, 0),
            acctd_rounded_rem_amount)) AS amount,
        sum(if(record_type = 'ENTRY', coalesce(entered_rounded_cr, 0) - coalesce(entered_rounded_dr, 0),
            entered_rounded_rem_amount)) AS entered
    FROM valid_requests r
    JOIN ap_records USING (ledger_id)
    JOIN payables_definitions USING (ledger_id)
    WHERE config_type = 'AP' AND source_application_id = 200
        AND (record_type = 'ENTRY' AND gl_date::DATE <= periodenddate OR record_type = 'OPEN_ITEM' AND ready)
    GROUP BY ALL
)
SELECT config_id, code_combination_id, segments, ledger_id AS ledger, ledger_name, accountdescription, fiscalyear,
    period, periodenddate,
    ccy1, round(amount * rate, 2)::DECIMAL(18, 2) AS ccy1amt,
    ccy2, round(amount, 2)::DECIMAL(18, 2) AS ccy2amt,
    ccy3, round(entered, 2)::DECIMAL(18, 2) AS ccy3amt, key_values, record_type, entry_count
FROM totals
JOIN accounts_in_scope USING (config_id, code_combination_id)
JOIN valid_requests USING (config_id)
WHERE amount <> 0 AND entered <> 0
