-- uses: incremental_journal_extract
WITH lines AS (
    SELECT * REPLACE (regexp_replace(ccy3, '[\t\r\n]', ' ', 'g') AS ccy3), strftime(run_ts, '%Y%m%d%H%M%S') AS batch_id,
        greatest(abs(ccy1amt), abs(ccy2amt), abs(ccy3amt)) < 10000000000 AS readable
    FROM incremental_journal_extract
    JOIN extract_configs USING (config_id)
    WHERE output_type IN ('S', 'X')
)
SELECT 'GLTRAN_MAIN_' || upper(config_code) || '_' || batch_id || '.txt' AS file_name, ccy3, batch_id,
    count(*) AS record_count, count(DISTINCT documentnumber) AS document_count, min(postingdate) AS first_posting,
    max(postingdate) AS last_posting, count(*) FILTER (NOT readable) AS unreadable_count,
    sum(if(readable, ccy1amt, 0)) AS global_total, sum(if(readable, ccy2amt, 0)) AS local_total,
    sum(if(readable, ccy3amt, 0)) AS entered_total
FROM lines
GROUP BY ALL
