-- uses: account_period_totals, signed_lines
SELECT ledger_id, period_name, code_combination_id, coalesce(activity, 0) AS balance_net,
    coalesce(posted, 0) AS journal_net, balance_net - journal_net AS difference,
    coalesce(balance_rows, 0) AS balance_rows, coalesce(lines, 0) AS line_count
FROM account_period_totals
FULL JOIN (
    SELECT ledger_id, period_name, code_combination_id, sum(amount) AS posted, count(*) AS lines
    FROM signed_lines
    WHERE status = 'P' AND actual_flag = 'A'
    GROUP BY ALL
) USING (ledger_id, period_name, code_combination_id)
WHERE difference <> 0
