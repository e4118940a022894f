-- uses: signed_lines, exact_period_end_rates
WITH rated AS (
    SELECT ledger_id, period_name, code_combination_id, amount,
        if(ledger_currency = 'USD', 1, coalesce(d.rate, r.inverse)) AS daily_rate,
        if(ledger_currency = 'USD', 1, c.rate) AS closing_rate,
        daily_rate IS NOT NULL AND closing_rate IS NOT NULL AS has_rates
    FROM signed_lines
    JOIN ledger_periods USING (ledger_id, period_name)
    LEFT JOIN exact_period_end_rates c
        ON c.from_currency = ledger_currency AND c.to_currency = 'USD' AND as_of = end_date
    ASOF LEFT JOIN (SELECT * FROM daily_top_rates WHERE to_currency = 'USD') d
        ON d.from_currency = ledger_currency AND d.conversion_date <= default_effective_date
    ASOF LEFT JOIN (SELECT * FROM daily_top_rates WHERE from_currency = 'USD') r
        ON r.to_currency = ledger_currency AND r.conversion_date <= default_effective_date
    WHERE status = 'P' AND actual_flag = 'A'
)
SELECT ledger_id, period_name, code_combination_id, count(*) AS line_count, sum(amount) AS local_total,
    count(*) FILTER (NOT has_rates) AS unrated_lines,
    sum(if(has_rates, round(amount * daily_rate, 2), 0)) AS usd_daily,
    sum(if(has_rates, round(amount * closing_rate, 2), 0)) AS usd_closing,
    usd_closing - usd_daily AS difference
FROM rated
GROUP BY 1, 2, 3
