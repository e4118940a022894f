-- uses: actual_balances, describe_accounts, exact_period_end_rates
WITH totals AS (
    SELECT ledger_id, period_name, end_date AS period_end, segment1 AS company, natural_account, account_type,
        ledger_currency, sum(strict_closing) AS amount
    FROM actual_balances
    JOIN ledger_periods USING (ledger_id, period_name)
    JOIN describe_accounts USING (ledger_id, code_combination_id)
    JOIN accounts USING (code_combination_id)
    WHERE enabled_flag = 'Y' AND account_type IN ('A', 'L', 'O', 'R', 'E')
    GROUP BY ALL
)
SELECT t.* EXCLUDE (ledger_currency, amount), round(amount, 2)::DECIMAL(18, 2) AS local_amount,
    if(ledger_currency = 'USD', round(amount, 2), round(round(amount * rate, 3), 2))::DECIMAL(18, 2) AS usd_amount
FROM totals t
LEFT JOIN exact_period_end_rates ON from_currency = ledger_currency AND to_currency = 'USD' AND as_of = period_end
