-- uses: signed_lines
WITH journals AS (
    SELECT je_header_id, ledger_id, period_name, currency_code, count(*) AS line_count,
        sum(greatest(amount, 0)) AS debit, list_sort(list(code_combination_id || ':' || amount)) AS content
    FROM signed_lines
    WHERE actual_flag = 'A' AND reversed_je_header_id IS NULL AND amount <> 0
    GROUP BY ALL
)
SELECT je_header_id, ledger_id, period_name, min(je_header_id) OVER twins AS first_header_id,
    count(*) OVER twins AS group_size, line_count, debit
FROM journals
WINDOW twins AS (PARTITION BY ledger_id, period_name, currency_code, content)
QUALIFY group_size > 1
