-- uses: valid_requests, accounts_in_scope
SELECT config_id, code_combination_id, segments, ledger_id AS ledger, accountdescription, periodenddate,
    gl_date::DATE AS postingdate, source_entity_id AS documentnumber, party_id AS supplier,
    ccy1, round((coalesce(acctd_rounded_cr, 0) - coalesce(acctd_rounded_dr, 0)) * rate, 2)::DECIMAL(18, 2) AS ccy1amt,
    ccy2, round(coalesce(acctd_rounded_cr, 0) - coalesce(acctd_rounded_dr, 0), 2)::DECIMAL(18, 2) AS ccy2amt,
    trx_currency_code AS ccy3,
    round(coalesce(entered_rounded_cr, 0) - coalesce(entered_rounded_dr, 0), 2)::DECIMAL(18, 2) AS ccy3amt
FROM valid_requests
JOIN ledger_periods USING (ledger_id, period_name)
JOIN ap_records USING (ledger_id)
JOIN accounts_in_scope USING (config_id, code_combination_id)
WHERE config_type = 'AP' AND record_type = 'ENTRY' AND source_application_id = 200
    AND gl_date::DATE BETWEEN start_date AND end_date
