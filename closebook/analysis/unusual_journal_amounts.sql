-- uses: signed_lines
WITH centred AS (
    SELECT *, ln(abs(amount)::DOUBLE) AS x, median(x) OVER (PARTITION BY ledger_id, code_combination_id) AS centre
    FROM signed_lines
    WHERE status = 'P' AND actual_flag = 'A' AND amount <> 0
),
scaled AS (
    SELECT *, median(abs(x - centre)) OVER account AS spread
    FROM centred
    WINDOW account AS (PARTITION BY ledger_id, code_combination_id)
    QUALIFY count(*) OVER account >= 20 AND spread >= 0.000001
)
SELECT je_header_id, je_line_num, ledger_id, code_combination_id, amount::DECIMAL(38, 8) AS amount,
    exp(centre) AS typical_amount, (x - centre) / (1.4826 * spread) AS score
FROM scaled
WHERE score > 3.5
