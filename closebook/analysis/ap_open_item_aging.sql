SELECT ledger_id, code_combination_id, trx_currency_code,
    CASE
        WHEN age < 0 THEN 'future'
        WHEN age BETWEEN 0 AND 30 THEN '0-30'
        WHEN age BETWEEN 31 AND 60 THEN '31-60'
        WHEN age BETWEEN 61 AND 90 THEN '61-90'
        WHEN age > 90 THEN 'over 90'
        ELSE 'undated'
    END AS bucket,
    count(*) AS item_count, count(DISTINCT party_id) AS supplier_count,
    sum(coalesce(acctd_rounded_rem_amount, 0)) AS local_amount,
    sum(coalesce(entered_rounded_rem_amount, 0)) AS entered_amount
FROM (SELECT *, DATE '2024-12-31' - gl_date::DATE AS age FROM ap_records)
WHERE record_type = 'OPEN_ITEM' AND source_application_id = 200
GROUP BY ALL
