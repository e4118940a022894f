-- uses: resolve_periods, exact_period_end_rates
SELECT c.* EXCLUDE (period_name), p.period_name, p.fiscalyear, p.period, p.periodenddate,
    l.ledger_name, l.chart_of_accounts_id AS ledger_chart_id, c.global_currency AS ccy1, l.currency_code AS ccy2,
    CASE WHEN ccy1 = ccy2 THEN 1 ELSE x.rate END AS rate,
    CASE
        WHEN p.error_code IS NOT NULL THEN p.error_code
        WHEN ccy1 IS NULL THEN 'GLOBAL_CURRENCY_CODE_NOT_FOUND'
        WHEN ccy2 IS NULL THEN 'LOCAL_CURRENCY_CODE_NOT_FOUND'
        WHEN ccy1 <> ccy2 AND x.rate IS NULL THEN 'CONVERSION_RATE_NOT_FOUND'
    END AS error_code
FROM extract_configs c
JOIN resolve_periods p USING (config_id)
LEFT JOIN ledgers l ON l.ledger_id = c.ledger_id
LEFT JOIN exact_period_end_rates x
    ON x.from_currency = l.currency_code AND x.to_currency = c.global_currency AND x.as_of = p.periodenddate
