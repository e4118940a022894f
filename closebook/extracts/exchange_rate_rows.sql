-- uses: fx_effective_dates
-- Rates twice over: from each pair's latest date across types, and from its latest date within the requested type.
WITH dated AS (
    SELECT config_id, effective_date, from_currency, to_currency, conversion_date, round(conversion_rate, 8) AS rate,
        user_conversion_type = coalesce(rate_type, conversion_type)
            AND length(from_currency) = 3 AND length(to_currency) = 3 AS wanted,
        unnest([false, true]) AS within_type
    FROM fx_effective_dates
    JOIN extract_configs USING (config_id)
    JOIN daily_rates ON conversion_date <= effective_date
),
kept AS (
    SELECT *
    FROM dated
    WHERE wanted OR NOT within_type
    WINDOW pair AS (PARTITION BY config_id, within_type, from_currency, to_currency)
    QUALIFY wanted AND conversion_date = max(conversion_date) OVER pair
),
completed AS (
    SELECT *, round(rate, 5) AS published, false AS inverse FROM kept
    UNION ALL
    SELECT * REPLACE (to_currency AS from_currency, from_currency AS to_currency),
        ((20000000000000 // (abs(rate) * 100000000)::HUGEINT + 1) // 2)::DECIMAL(20, 0) * 0.00001, true
    FROM kept k
    WHERE rate IS DISTINCT FROM 0 AND NOT EXISTS (
        SELECT 1
        FROM kept o
        WHERE o.config_id = k.config_id AND o.within_type = k.within_type
            AND o.from_currency = k.to_currency AND o.to_currency = k.from_currency
    )
)
SELECT config_id, effective_date AS date, from_currency AS fromcurrency, to_currency AS tocurrency,
    published::DECIMAL(20, 5) AS exchangerate, inverse, type_id AS typeid, custom_text AS customtext,
    conversion_date AS rate_date, within_type
FROM completed
JOIN extract_configs USING (config_id)
