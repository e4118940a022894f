-- uses: ledger_periods, daily_top_rates
WITH lookups AS (
    SELECT DISTINCT pair.from_currency, pair.to_currency, p.end_date AS as_of
    FROM (
        SELECT from_currency, to_currency FROM daily_rates
        UNION
        SELECT to_currency, from_currency FROM daily_rates
    ) pair
    JOIN ledger_periods p ON pair.from_currency <> pair.to_currency
),
closing AS (
    SELECT from_currency, to_currency, conversion_date, round(max(conversion_rate), 8) AS rate
    FROM daily_rates
    WHERE starts_with(user_conversion_type, 'Period End') AND conversion_rate IS NOT NULL
    GROUP BY ALL
)
SELECT l.*,
    CASE WHEN c.rate IS NOT NULL THEN 1 WHEN d.rate IS NOT NULL THEN 2 WHEN r.inverse IS NOT NULL THEN 3 END AS tier,
    coalesce(c.rate::DECIMAL(38, 18), d.rate, r.inverse) AS rate,
    CASE tier WHEN 1 THEN c.conversion_date WHEN 2 THEN d.conversion_date WHEN 3 THEN r.conversion_date END AS rate_date
FROM lookups l
ASOF LEFT JOIN closing c
    ON c.from_currency = l.from_currency AND c.to_currency = l.to_currency AND c.conversion_date <= l.as_of
ASOF LEFT JOIN daily_top_rates d
    ON d.from_currency = l.from_currency AND d.to_currency = l.to_currency AND d.conversion_date <= l.as_of
ASOF LEFT JOIN daily_top_rates r
    ON r.from_currency = l.to_currency AND r.to_currency = l.from_currency AND r.conversion_date <= l.as_of
