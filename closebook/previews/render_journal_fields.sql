SELECT je_header_id, je_line_num,
    CASE WHEN abs(accounted) >= 10000000000 THEN repeat('#', 14)
        ELSE lpad(regexp_replace(accounted::VARCHAR, '^(-?)0\.', '\1.'), 14, ' ') END AS local_text,
    CASE WHEN abs(entered) >= 10000000000 THEN repeat('#', 14)
        ELSE lpad(regexp_replace(entered::VARCHAR, '^(-?)0\.', '\1.'), 14, ' ') END AS entered_text,
    strftime(creation_date, '%m/%d/%Y') AS mdy_slash, strftime(creation_date, '%m%d%Y') AS mdy,
    strftime(creation_date, '%d/%m/%Y') AS dmy_slash, strftime(creation_date, '%d%m%Y') AS dmy
FROM (
    SELECT *, round(coalesce(accounted_dr, 0) - coalesce(accounted_cr, 0), 2) AS accounted,
        round(coalesce(entered_dr, 0) - coalesce(entered_cr, 0), 2) AS entered
    FROM journal_lines
)
