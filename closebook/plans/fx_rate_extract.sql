-- uses: exchange_rate_rows
SELECT * EXCLUDE (rate_date, within_type) FROM exchange_rate_rows WHERE NOT within_type
