-- uses: receivables_rows
SELECT * EXCLUDE (key_values, once) FROM receivables_rows WHERE NOT once
