-- uses: asof_rates
WITH RECURSIVE steps AS (
    SELECT * FROM asof_rates WHERE rate > 0 AND length(from_currency) = 3 AND length(to_currency) = 3
),
chains AS (
    SELECT as_of, [from_currency, 'USD'] AS path, rate AS usd_rate FROM steps WHERE to_currency = 'USD'
    UNION ALL
    SELECT c.as_of, list_prepend(from_currency, path), rate * usd_rate
    FROM chains c
    JOIN steps s ON s.as_of = c.as_of AND s.to_currency = path[1]
    WHERE NOT list_contains(path, from_currency)
)
SELECT as_of, path[1] AS currency, (len(path) - 1)::INT AS hops, path[2] AS next_currency, usd_rate
FROM chains
QUALIFY row_number() OVER (PARTITION BY as_of, currency ORDER BY hops, path) = 1
