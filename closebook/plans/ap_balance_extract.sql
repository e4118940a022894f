-- uses: payables_rows
SELECT * EXCLUDE (ledger_name, key_values, record_type, entry_count) FROM payables_rows WHERE record_type = 'ENTRY'
