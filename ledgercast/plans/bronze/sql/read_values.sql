-- How each different raw value of each column reads, and its problem if it doesn't.
-- uses: raw_cells
WITH labels (column_name, table_name, code, label) AS (
    VALUES
        ('frequency', 'bronze_account', 'POPLATEK MESICNE', 'MENSAL'),
        ('frequency', 'bronze_account', 'POPLATEK TYDNE', 'SEMANAL'),
        ('frequency', 'bronze_account', 'POPLATEK PO OBRATU', 'POR_TRANSACAO'),
        ('type', 'bronze_disp', 'OWNER', 'TITULAR'),
        ('type', 'bronze_disp', 'DISPONENT', 'DEPENDENTE'),
        ('type', 'bronze_trans', 'PRIJEM', 'CREDITO'),
        ('type', 'bronze_trans', 'VYDAJ', 'DEBITO'),
        ('type', 'bronze_trans', 'VYBER', 'SAQUE'),
        ('operation', 'bronze_trans', 'VYBER KARTOU', 'SAQUE_CARTAO'),
        ('operation', 'bronze_trans', 'VKLAD', 'DEPOSITO_DINHEIRO'),
        ('operation', 'bronze_trans', 'PREVOD Z UCTU', 'TRANSFERENCIA_RECEBIDA'),
        ('operation', 'bronze_trans', 'VYBER', 'SAQUE_DINHEIRO'),
        ('operation', 'bronze_trans', 'PREVOD NA UCET', 'TRANSFERENCIA_ENVIADA'),
        ('k_symbol', 'any', 'POJISTNE', 'SEGURO'),
        ('k_symbol', 'any', 'SLUZBY', 'TARIFA_EXTRATO'),
        ('k_symbol', 'any', 'UROK', 'JUROS'),
        ('k_symbol', 'any', 'SANKC. UROK', 'JUROS_PENALIDADE'),
        ('k_symbol', 'any', 'SIPO', 'PAGAMENTO_DOMESTICO'),
        ('k_symbol', 'any', 'DUCHOD', 'PENSAO'),
        ('k_symbol', 'any', 'UVER', 'PAGAMENTO_EMPRESTIMO'),
        ('k_symbol', 'any', 'LEASING', 'LEASING')
),
kinds AS (
    SELECT *,
           nullif(nullif(regexp_replace(raw_value, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g'), ''), '?') AS text,
           CASE
               WHEN column_name IN ('frequency', 'type', 'operation', 'k_symbol') AND table_name <> 'bronze_card' THEN 'code'
               WHEN column_name IN ('amount', 'balance', 'payments', 'a10', 'a12', 'a13') THEN 'number'
               WHEN column_name = 'duration' OR regexp_full_match(column_name, 'a([4-9]|1[0-9])') THEN 'whole'
               WHEN column_name IN ('date', 'issued', 'birth_number') THEN 'date'
           END AS kind,
           CASE WHEN regexp_matches(raw_value, '^[0-9]{6}') THEN raw_value[1:6]::INT END AS digits
    FROM (SELECT DISTINCT table_name, column_name, raw_value FROM raw_cells)
),
readings AS (
    SELECT kinds.*, label,
           CASE WHEN regexp_full_match(text, '[+-]?[0-9]{1,12}(\.[0-9]+)?') THEN text::DOUBLE END AS number,
           kinds.column_name = 'birth_number' AND digits // 100 % 100 > 50 AS female,
           try_strptime((19000000 + digits - IF(female, 5000, 0))::VARCHAR, '%Y%m%d')::DATE AS day
    FROM kinds
    LEFT JOIN labels
        ON labels.column_name = kinds.column_name AND code = text
       AND labels.table_name = IF(kinds.column_name = 'k_symbol', 'any', kinds.table_name)
)
SELECT *,
       CASE
           WHEN kind = 'code' AND text IS NOT NULL AND label IS NULL THEN 'unknown_code'
           WHEN kind IN ('number', 'whole') AND text IS NOT NULL AND number IS NULL THEN 'bad_number'
           WHEN kind = 'whole' AND regexp_matches(text, '\..*[1-9]') THEN 'bad_number'
           WHEN kind = 'date' AND day IS NULL THEN 'bad_date'
       END AS problem
FROM readings
