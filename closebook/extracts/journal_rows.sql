-- uses: valid_requests, signed_lines, accounts_in_scope
-- Every posted line in scope, marked with the journal extracts that keep it.
SELECT r.config_id, segments, r.ledger_id AS ledger, accountdescription, periodenddate,
    posted_date::DATE AS postingdate, creation_date::DATE AS documentdate, je_header_id AS documentnumber, je_line_num,
    ccy1, round(amount * rate, 2)::DECIMAL(18, 2) AS ccy1amt,
    ccy2, round(amount, 2)::DECIMAL(18, 2) AS ccy2amt,
    currency_code AS ccy3, round(entered, 2)::DECIMAL(18, 2) AS ccy3amt,
    actual_flag = 'A' AND batch_name IS NOT NULL AND enabled_flag = 'Y' AS standard,
    amount <> 0 AND entered <> 0 AS nonzero,
    posted_date, key_values, r.extras,
    [CASE WHEN list_contains([e.n FOR e IN shown], i) THEN all_segments[i] END FOR i IN range(1, 6)] AS sorted_segments,
    [
        CASE e.column_name
            WHEN 'h.batch_name' THEN batch_name
            WHEN 'h.period_name' THEN l.period_name
            WHEN 'h.currency_code' THEN currency_code
            WHEN 'h.actual_flag' THEN actual_flag
            WHEN 'h.journal_name' THEN journal_name
            WHEN 'h.je_category' THEN je_category
            WHEN 'h.je_source' THEN je_source
            WHEN 'h.accrual_rev_period_name' THEN accrual_rev_period_name
            WHEN 'l.status' THEN status
            WHEN 'l.description' THEN description
            WHEN 'l.tax_code' THEN tax_code
            WHEN 'l.invoice_identifier' THEN invoice_identifier
        END
        FOR e IN r.extras
    ] AS extra_fields
FROM (SELECT * REPLACE ([e FOR e IN coalesce(extras, []) IF e.display_yn = 'Y'] AS extras) FROM valid_requests) r
JOIN signed_lines l ON l.ledger_id = r.ledger_id AND l.period_name = r.period_name
JOIN accounts_in_scope a ON a.config_id = r.config_id AND a.code_combination_id = l.code_combination_id
WHERE config_type = 'GLTRANS' AND status = 'P' AND posted_date > TIMESTAMP '1900-01-01'
