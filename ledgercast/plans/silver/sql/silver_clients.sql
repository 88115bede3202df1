-- uses: clean_rows
SELECT client.key AS client_id, link.cell['account_id'].raw AS account_id, link.cell['type'].label AS relationship_type,
       client.cell['district_id'].raw AS district_id,
       IF(client.cell['birth_number'].female, 'F', 'M') AS gender, client.cell['birth_number'].day AS birth_date,
       card.key AS card_id, card.cell['type'].raw AS card_type, card.cell['issued'].day AS card_issued
FROM (FROM clean_rows WHERE table_name = 'bronze_client') client
JOIN (FROM clean_rows WHERE table_name = 'bronze_disp') link ON link.cell['client_id'].raw = client.key
LEFT JOIN (FROM clean_rows WHERE table_name = 'bronze_card') card ON card.cell['disp_id'].raw = link.key
QUALIFY count(*) OVER (PARTITION BY client.key) = 1
