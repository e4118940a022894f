-- uses: exact_period_end_rates
SELECT * REPLACE (rate::VARCHAR::DOUBLE AS rate) FROM exact_period_end_rates
