WITH sources AS (
    SELECT unnest(definition_sources) AS name FROM ledgers
    INTERSECT
    SELECT unnest(subledger_sources) FROM ledgers
)
SELECT ledger_id,
    coalesce(len(definition_codes), 0)::INT AS definition_count,
    CASE WHEN definition_count = 1 THEN definition_codes[1] END AS definition_code,
    (SELECT count(*)::INT FROM sources) AS source_count,
    (SELECT CASE WHEN count(*) = 1 THEN min(name) END FROM sources) AS journal_source,
    definition_count = 1 AND (SELECT count(*) = 1 FROM sources) AS ready
FROM ledgers
