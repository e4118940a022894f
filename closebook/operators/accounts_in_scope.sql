-- uses: account_scope, natural_segments, value_descriptions
-- One row per config and account in its scope, with the account's key and description under that config.
WITH listed AS (
    SELECT c.config_id, c.ledger_id, a.*,
        [segment1, segment2, segment3, segment4, segment5, segment6, segment7, segment8, segment9] AS all_segments,
        [
            struct_insert(e, n := list_position(['SEGMENT' || i FOR i IN range(1, 10)], e.segment_name))
            FOR e IN coalesce(c.layout, []) IF e.segment_disp = 'Y'
        ] AS shown
    FROM (SELECT DISTINCT config_id, concatenated_segments FROM account_scope) s
    JOIN accounts a USING (concatenated_segments)
    JOIN extract_configs c USING (config_id)
),
keyed AS (
    SELECT *,
        [all_segments[e.n] FOR e IN shown] AS raw_key,
        [
            CASE WHEN e.n IS NULL THEN e.segment_desc ELSE regexp_replace(
                CASE WHEN e.rm_leadzero = 'Y' THEN regexp_replace(all_segments[e.n], '(?s)^0+(.)', '\1')
                    ELSE all_segments[e.n] END,
                '[^\p{L}\p{Nd}'' ]', CASE WHEN e.rm_special_char = 'Y' THEN '' ELSE '\0' END, 'g') END
            FOR e IN shown
        ] AS key_values
    FROM listed
)
SELECT k.* EXCLUDE (ledger_id),
    coalesce(array_to_string([coalesce(v, '') FOR v IN key_values], '|'), '') AS segments,
    all_segments[n.segment_position] AS natural_account, n.value_set_name, d.accountdescription
FROM keyed k
LEFT JOIN natural_segments n USING (ledger_id)
LEFT JOIN value_descriptions d
    ON d.value_set_name = n.value_set_name AND d.flex_value = all_segments[n.segment_position]
