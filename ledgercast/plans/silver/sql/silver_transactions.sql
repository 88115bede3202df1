-- uses: clean_rows
SELECT key AS trans_id, cell['account_id'].raw AS account_id, cell['date'].day AS date,
       cell['type'].label AS type, cell['operation'].label AS operation,
       cell['amount'].number AS amount, cell['balance'].number AS balance,
       cell['k_symbol'].label AS k_symbol, cell['bank'].text AS bank, cell['account'].text AS account
FROM clean_rows
WHERE table_name = 'bronze_trans' AND regexp_full_match(account_id, '[0-9]{1,18}')
  AND type IS NOT NULL AND amount IS NOT NULL AND balance IS NOT NULL
