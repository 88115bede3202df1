-- uses: clean_rows
SELECT key AS order_id, cell['account_id'].raw AS account_id, cell['bank_to'].raw AS bank_to,
       cell['account_to'].raw AS account_to, cell['amount'].number AS amount, cell['k_symbol'].label AS k_symbol
FROM clean_rows
WHERE table_name = 'bronze_order'
