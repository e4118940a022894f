-- uses: gl_balance_backfill
SELECT CASE grouping(account_type, ledger_id) WHEN 0 THEN 'ledger' WHEN 1 THEN 'type' ELSE 'month' END AS level,
    close_month, account_type, ledger_id,
    sum(if(usd_amount > 0, usd_amount, 0)) AS usd_debit, sum(if(usd_amount < 0, -usd_amount, 0)) AS usd_credit,
    usd_debit - usd_credit AS usd_net,
    count(*) FILTER (local_amount IS NOT NULL AND usd_amount IS NULL) AS untranslated_rows
FROM (SELECT *, date_trunc('month', period_end)::DATE AS close_month FROM gl_balance_backfill)
JOIN ledger_periods USING (ledger_id, period_name)
WHERE period_num <= 12
GROUP BY close_month, ROLLUP (account_type, ledger_id)
