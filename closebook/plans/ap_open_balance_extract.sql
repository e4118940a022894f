-- uses: payables_rows
SELECT * EXCLUDE (key_values, record_type, entry_count) RENAME (ledger AS ledgerid, ledger_name AS ledgername)
FROM payables_rows
WHERE record_type = 'OPEN_ITEM'
