SELECT config_id,
    CASE date_mode
        WHEN 'LAST' THEN date_trunc('month', base)::DATE - 1
        WHEN 'FIRST' THEN date_trunc('month', base)::DATE
        ELSE base
    END AS effective_date,
    CASE date_mask
        WHEN 'MM/DD/YYYY' THEN strftime(effective_date, '%m/%d/%Y')
        WHEN 'MMDDYYYY' THEN strftime(effective_date, '%m%d%Y')
        WHEN 'DDMMYYYY' THEN strftime(effective_date, '%d%m%Y')
        ELSE strftime(effective_date, '%d/%m/%Y')
    END AS date_text
FROM (SELECT *, coalesce(base_date, run_ts::DATE) AS base FROM extract_configs WHERE config_type = 'FX')
