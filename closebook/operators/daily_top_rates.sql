-- The largest rate per pair and day, and its inverse to 18 places. Integer division keeps the inverse exact.
SELECT from_currency, to_currency, conversion_date, rate,
    (sign(units) * ((2000000000000000000000000000000000000 // nullif(abs(units), 0) + 1) // 2))::DECIMAL(38, 0)
        * 0.000000000000000001 AS inverse
FROM (
    SELECT from_currency, to_currency, conversion_date, max(conversion_rate) AS rate,
        replace(max(conversion_rate)::VARCHAR, '.', '')::HUGEINT AS units
    FROM daily_rates
    GROUP BY ALL
)
