-- uses: journal_rows, posting_high_water
WITH windows AS (
    SELECT config_id, high_mark,
        coalesce(
            list_max([
                m.last_extract_date FOR m IN marks
                IF incremental_flag = 'Y' AND m.fiscal_year = r.fiscalyear AND m.period_name = r.period_name
            ]),
            TIMESTAMP '1900-01-01'
        ) AS low_mark
    FROM valid_requests r
    JOIN posting_high_water USING (config_id)
)
SELECT j.*, low_mark, high_mark
FROM journal_rows j
JOIN windows USING (config_id)
WHERE standard AND posted_date > low_mark AND posted_date <= high_mark
