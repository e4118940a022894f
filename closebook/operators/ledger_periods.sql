SELECT ledger_id, currency_code AS ledger_currency, unnest(periods, recursive := true)
FROM ledgers
