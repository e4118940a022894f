-- uses: ledger_periods
SELECT as_of, from_currency, to_currency, conversion_date, conversion_type, conversion_rate,
    (as_of - conversion_date)::INT AS age_days
FROM (SELECT DISTINCT end_date AS as_of FROM ledger_periods)
JOIN daily_rates ON conversion_date <= as_of
QUALIFY conversion_date = max(conversion_date) OVER (PARTITION BY as_of, from_currency, to_currency)
