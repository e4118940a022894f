-- uses: checked_requests
SELECT config_id, config_type, ledger_id AS ledger, period_name, fiscalyear, period, periodenddate, ccy1, ccy2,
    CASE WHEN error_code IS NULL THEN rate::VARCHAR::DOUBLE END AS rate, error_code
FROM checked_requests
