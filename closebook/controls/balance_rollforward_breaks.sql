-- uses: actual_balances
WITH periods AS (
    SELECT ledger_id, code_combination_id, currency_code, period_year, period_num, sum(opening) AS opening,
        sum(closing) AS closing
    FROM actual_balances
    WHERE period_year IS NOT NULL AND period_num IS NOT NULL
    GROUP BY ALL
)
SELECT p.* EXCLUDE (opening, closing), e.period_num AS previous_num, p.opening, e.closing AS previous_closing,
    p.opening - e.closing AS difference
FROM periods p
ASOF JOIN periods e
    ON e.ledger_id = p.ledger_id AND e.code_combination_id = p.code_combination_id
    AND e.currency_code = p.currency_code AND e.period_year = p.period_year AND e.period_num < p.period_num
WHERE p.opening <> e.closing OR e.period_num <> p.period_num - 1
