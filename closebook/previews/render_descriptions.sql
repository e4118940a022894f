-- uses: describe_accounts
SELECT ledger_id, code_combination_id, rpad(accountdescription, 50, ' ') AS padded,
    rpad(nullif(regexp_replace(accountdescription, '[^\p{L}\p{Nd}'' ]', '', 'g'), ''), 50, ' ') AS cleaned
FROM describe_accounts
