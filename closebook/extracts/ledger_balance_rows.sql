-- uses: valid_requests, actual_balances, accounts_in_scope
-- Closing balances twice over: from all accounts, and from leaf companies only.
WITH leaves AS (
    SELECT DISTINCT ledger_id, flex_value
    FROM (SELECT ledger_id, unnest(segments).value_set_name AS value_set_name FROM ledgers)
    JOIN segment_values USING (value_set_name)
    WHERE summary_flag = 'N'
),
selected AS (
    SELECT r.config_id, raw_key, key_values, segments, accountdescription, b.currency_code AS ccy3, strict_closing,
        strict_entered_closing, unnest(if(f.flex_value IS NULL, [false], [false, true])) AS leaf_only
    FROM valid_requests r
    JOIN actual_balances b
        ON b.ledger_id = r.ledger_id AND b.period_year = r.fiscalyear AND b.period_name = r.period_name
    JOIN accounts_in_scope a ON a.config_id = r.config_id AND a.code_combination_id = b.code_combination_id
    LEFT JOIN leaves f ON f.ledger_id = r.ledger_id AND f.flex_value = a.segment1
    WHERE config_type = 'GLBAL' AND a.chart_of_accounts_id = ledger_chart_id AND enabled_flag = 'Y'
        AND account_type IN ('A', 'L', 'O', 'R', 'E')
),
totals AS (
    SELECT * EXCLUDE (strict_closing, strict_entered_closing), sum(strict_closing) AS amount,
        sum(strict_entered_closing) AS entered
    FROM selected
    GROUP BY ALL
)
SELECT config_id, segments, ledger_id AS ledger, accountdescription, fiscalyear, period, periodenddate,
    ccy1, if(ccy1 = ccy2, round(amount, 2), round(round(amount * rate, 3), 2))::DECIMAL(18, 2) AS ccy1amt,
    ccy2, round(amount, 2)::DECIMAL(18, 2) AS ccy2amt,
    ccy3, round(if(ccy3 = ccy2, amount, entered), 2)::DECIMAL(18, 2) AS ccy3amt, key_values, leaf_only
FROM totals
JOIN valid_requests USING (config_id)
