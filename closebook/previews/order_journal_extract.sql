-- uses: journal_rows
SELECT config_id, documentnumber, je_line_num,
    rank() OVER (PARTITION BY config_id ORDER BY k[1], k[2], k[3], k[4], k[5]) AS sort_rank,
    row_number() OVER (PARTITION BY config_id ORDER BY k[1], k[2], k[3], k[4], k[5], documentnumber, je_line_num)
        AS line_no
FROM (SELECT *, sorted_segments AS k FROM journal_rows WHERE standard)
