-- uses: exchange_rate_rows
SELECT * EXCLUDE (typeid, customtext, within_type) FROM exchange_rate_rows WHERE within_type
