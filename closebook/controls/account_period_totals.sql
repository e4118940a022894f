-- uses: actual_balances
SELECT ledger_id, period_name, code_combination_id, sum(opening) AS opening, sum(activity) AS activity,
    sum(closing) AS closing, count(*) AS balance_rows
FROM actual_balances
GROUP BY ALL
