-- uses: clean_rows
SELECT key AS district_id, cell['a2'].raw AS district_name, cell['a3'].raw AS region,
       cell['a4'].number::BIGINT AS population,
       cell['a5'].number::BIGINT AS municipalities_under_499,
       cell['a6'].number::BIGINT AS municipalities_500_1999,
       cell['a7'].number::BIGINT AS municipalities_2000_9999,
       cell['a8'].number::BIGINT AS municipalities_over_10000,
       cell['a9'].number::BIGINT AS cities,
       cell['a10'].number AS urban_population_ratio,
       cell['a11'].number::BIGINT AS average_salary,
       cell['a12'].number AS unemployment_rate_1995,
       cell['a13'].number AS unemployment_rate_1996,
       cell['a14'].number::BIGINT AS entrepreneurs_per_1000,
       cell['a15'].number::BIGINT AS crimes_1995,
       cell['a16'].number::BIGINT AS crimes_1996
FROM clean_rows
WHERE table_name = 'bronze_district'
