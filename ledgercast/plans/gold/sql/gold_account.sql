-- uses: silver_accounts, silver_clients, silver_districts
WITH owners AS (
    FROM silver_clients WHERE relationship_type = 'TITULAR' QUALIFY count(*) OVER (PARTITION BY account_id) = 1
)
SELECT a.account_id, a.date AS account_open_date, a.frequency AS account_frequency, a.district_id,
       d.district_name, d.region AS district_region, d.population AS district_population,
       d.urban_population_ratio AS district_urban_ratio, d.average_salary AS district_average_salary,
       d.unemployment_rate_1995 AS district_unemployment_1995, d.unemployment_rate_1996 AS district_unemployment_1996,
       d.entrepreneurs_per_1000 AS district_entrepreneurs_per_1000,
       d.crimes_1995 AS district_crimes_1995, d.crimes_1996 AS district_crimes_1996,
       o.client_id AS owner_client_id, o.gender AS owner_gender, o.birth_date AS owner_birth_date,
       o.district_id AS owner_district_id,
       (SELECT count(*) FROM silver_clients c
        WHERE c.account_id = a.account_id AND c.relationship_type = 'DEPENDENTE') AS dependent_count,
       o.card_id IS NOT NULL AS has_card, o.card_type, o.card_issued AS card_issued_date,
       a.loan_id IS NOT NULL AS has_loan, a.loan_date, a.loan_amount, a.loan_duration, a.loan_payments,
       a.loan_payments / nullif(a.loan_amount, 0) AS loan_payment_ratio, a.loan_status
FROM silver_accounts a
LEFT JOIN silver_districts d ON d.district_id = a.district_id
LEFT JOIN owners o ON o.account_id = a.account_id
