-- uses: ledger_periods
WITH asked AS (
    SELECT config_id, ledger_id, fiscal_year, period_name, cutoff_days,
        config_type IN ('GLBAL', 'FA', 'INV') AS by_calendar,
        CASE WHEN fiscal_year IS NULL AND period_name IS NULL THEN run_ts::DATE - cutoff_days END AS cutoff_day
    FROM extract_configs
    WHERE config_type IN ('GLBAL', 'GLTRANS', 'AP', 'AR', 'FA', 'INV')
),
named AS (
    SELECT a.*,
        CASE
            WHEN cutoff_day IS NULL THEN a.period_name
            WHEN NOT by_calendar THEN strftime(cutoff_day, '%b-%y')
            ELSE (
                SELECT CASE WHEN count(*) = 1 THEN min(p.period_name) END
                FROM ledger_periods p
                WHERE p.ledger_id = a.ledger_id AND cutoff_day BETWEEN p.start_date AND p.end_date
            )
        END AS wanted
    FROM asked a
),
checked AS (
    SELECT n.config_id, n.ledger_id, n.wanted,
        CASE
            WHEN cutoff_days IS NULL AND (fiscal_year IS NULL OR wanted IS NULL) THEN 'PERIOD_DETAILS_NOT_FOUND'
            WHEN cutoff_day IS NOT NULL AND wanted IS NULL THEN 'PERIOD_DETAILS_NOT_FOUND'
            WHEN coalesce(fiscal_year, p.period_year) IS NULL THEN 'YEAR_NOT_FOUND'
            WHEN coalesce(fiscal_year, p.period_year) IS DISTINCT FROM p.period_year THEN 'PERIOD_END_DATE_NOT_FOUND'
        END AS error_code
    FROM named n
    LEFT JOIN ledger_periods p ON p.ledger_id = n.ledger_id AND p.period_name = n.wanted
)
SELECT config_id, p.period_name, p.period_year AS fiscalyear, p.period_num AS period, p.end_date AS periodenddate,
    error_code
FROM checked c
LEFT JOIN ledger_periods p ON p.ledger_id = c.ledger_id AND p.period_name = c.wanted AND c.error_code IS NULL
