-- uses: actual_balances, exact_period_end_rates
WITH holdings AS (
    SELECT ledger_id, period_name, code_combination_id, currency_code, ledger_currency, end_date,
        sum(entered_closing) AS entered, sum(closing) AS booked
    FROM actual_balances
    JOIN ledger_periods USING (ledger_id, period_name)
    JOIN accounts USING (code_combination_id)
    WHERE account_type IN ('A', 'L') AND currency_code <> ledger_currency
    GROUP BY ALL
)
SELECT ledger_id, period_name, code_combination_id, currency_code,
    round(entered, 2)::DECIMAL(18, 2) AS entered_balance, round(booked, 2)::DECIMAL(18, 2) AS booked_balance,
    -- The whole and the fraction are multiplied apart, since one product would not fit 38 digits.
    round(trunc(entered) * rate + trunc((entered - trunc(entered)) * rate, 20), 2)::DECIMAL(18, 2) AS revalued_balance,
    (revalued_balance - booked_balance)::DECIMAL(18, 2) AS gain
FROM holdings
LEFT JOIN exact_period_end_rates ON from_currency = currency_code AND to_currency = ledger_currency AND as_of = end_date
