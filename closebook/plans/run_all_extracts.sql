-- uses: gl_balance_extract, incremental_journal_extract, ap_balance_extract, ar_balance_extract
-- uses: asset_balance_extract, inventory_balance_extract, fx_rate_extract
WITH counts AS (
    SELECT config_id, count(*) AS records
    FROM (
        SELECT config_id FROM gl_balance_extract
        UNION ALL SELECT config_id FROM incremental_journal_extract
        UNION ALL SELECT config_id FROM ap_balance_extract
        UNION ALL SELECT config_id FROM ar_balance_extract
        UNION ALL SELECT config_id FROM asset_balance_extract
        UNION ALL SELECT config_id FROM inventory_balance_extract
        UNION ALL SELECT config_id FROM fx_rate_extract
    )
    GROUP BY ALL
),
outcomes AS (
    SELECT c.config_id, c.config_code, c.config_type, c.run_ts, records,
        CASE
            WHEN c.config_type = 'FX' THEN if(records IS NULL, 'NO_DATA', NULL)
            WHEN r.config_id IS NULL THEN 'UNKNOWN_TYPE'
            ELSE r.error_code
        END AS error_code
    FROM extract_configs c
    LEFT JOIN checked_requests r ON r.config_id = c.config_id
    LEFT JOIN counts n ON n.config_id = c.config_id
)
SELECT config_id, config_code, config_type, if(error_code IS NULL, 'ok', 'error') AS status, error_code,
    coalesce(records, 0) AS record_count, run_ts::DATE AS run_date
FROM outcomes
