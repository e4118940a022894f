-- uses: ledger_balance_rows
SELECT * EXCLUDE (key_values, leaf_only) FROM ledger_balance_rows WHERE NOT leaf_only
