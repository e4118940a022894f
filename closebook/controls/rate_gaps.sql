WITH quotes AS (
    SELECT DISTINCT from_currency, to_currency, conversion_date AS day FROM daily_rates WHERE conversion_rate > 0
),
spans AS (
    SELECT from_currency, to_currency, min(day) AS first_day, (SELECT max(conversion_date) FROM daily_rates) AS last_day
    FROM quotes
    GROUP BY 1, 2
),
unquoted AS (
    SELECT *, day - (row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY day))::INT AS run
    FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM spans)
    ANTI JOIN quotes USING (from_currency, to_currency, day)
)
SELECT from_currency, to_currency, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days,
    max(day) = max(last_day) AS still_open
FROM unquoted
GROUP BY from_currency, to_currency, run
HAVING count(*) >= 4
