-- uses: ledger_periods
SELECT * FROM ledger_periods SEMI JOIN gl_balances USING (ledger_id, period_name)
