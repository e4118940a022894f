WITH RECURSIVE walk AS (
    SELECT je_header_id, je_header_id AS reached, period_name, reversed_je_header_id AS link, [je_header_id] AS path
    FROM journal_headers
    WHERE reversed_je_header_id IS NOT NULL
    UNION ALL
    SELECT w.je_header_id, h.je_header_id, h.period_name, h.reversed_je_header_id, list_append(path, h.je_header_id)
    FROM walk w
    JOIN journal_headers h ON h.je_header_id = w.link
    WHERE NOT list_contains(path, w.link)
),
ends AS (
    SELECT je_header_id, reached, period_name, (len(path) - 1)::INT AS depth,
        if(link IS NULL, 'complete', 'broken') AS status
    FROM walk
    WHERE link IS NULL OR link NOT IN (SELECT je_header_id FROM journal_headers)
)
SELECT je_header_id, reached AS root_header_id, e.period_name AS root_period_name, depth,
    coalesce(status, 'loop') AS chain_status, CASE WHEN status = 'complete' THEN depth % 2 = 0 END AS reinstates
FROM journal_headers
LEFT JOIN ends e USING (je_header_id)
WHERE reversed_je_header_id IS NOT NULL
