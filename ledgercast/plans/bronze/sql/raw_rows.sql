-- Every row of the eight raw tables, as its key and a list of (column, value) cells.
SELECT table_name, cells[1].value AS key, cells
FROM (
    SELECT table_name, list_transform(names, lambda name, place: {'name': name, 'value': texts[place]}) AS cells
    FROM (
        SELECT 'bronze_account' AS table_name,
               ['account_id', 'district_id', 'date', 'frequency'] AS names,
               [account_id, district_id, date, frequency] AS texts
        FROM bronze_account
        UNION ALL
        SELECT 'bronze_card', ['card_id', 'disp_id', 'issued', 'type'], [card_id, disp_id, issued, type]
        FROM bronze_card
        UNION ALL
        SELECT 'bronze_client', ['client_id', 'district_id', 'birth_number'], [client_id, district_id, birth_number]
        FROM bronze_client
        UNION ALL
        SELECT 'bronze_disp', ['disp_id', 'client_id', 'account_id', 'type'], [disp_id, client_id, account_id, type]
        FROM bronze_disp
        UNION ALL
        SELECT 'bronze_district', list_transform(range(1, 17), lambda number: 'a' || number),
               [a1, a2, a3, a4, a5, a6, a7, a8, a9, a10, a11, a12, a13, a14, a15, a16]
        FROM bronze_district
        UNION ALL
        SELECT 'bronze_loan', ['loan_id', 'account_id', 'date', 'amount', 'duration', 'payments', 'status'],
               [loan_id, account_id, date, amount, duration, payments, status]
        FROM bronze_loan
        UNION ALL
        SELECT 'bronze_order', ['order_id', 'account_id', 'bank_to', 'account_to', 'amount', 'k_symbol'],
               [order_id, account_id, bank_to, account_to, amount, k_symbol]
        FROM bronze_order
        UNION ALL
        SELECT 'bronze_trans',
               ['trans_id', 'account_id', 'date', 'type', 'operation', 'amount', 'balance', 'k_symbol', 'bank', 'account'],
               [trans_id, account_id, date, type, operation, amount, balance, k_symbol, bank, account]
        FROM bronze_trans
    )
)
