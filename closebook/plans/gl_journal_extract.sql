-- uses: journal_rows
SELECT config_id, segments, ledger, accountdescription, periodenddate, postingdate, documentdate, documentnumber,
    je_line_num, ccy1, ccy1amt, ccy2, ccy2amt, ccy3, ccy3amt
FROM journal_rows
WHERE standard
