-- uses: gold_account, gold_monthly_movements, feature_values
WITH static_cells AS (
    FROM (SELECT typeof(COLUMNS(*)) || ':' || (COLUMNS(*) IS NULL) FROM gold_account) UNPIVOT (cell FOR feature IN (COLUMNS(*)))
),
monthly_cells AS (
    FROM (SELECT typeof(COLUMNS(*)) || ':' || (COLUMNS(*) IS NULL) FROM gold_monthly_movements)
    UNPIVOT (cell FOR feature IN (COLUMNS(*)))
)
SELECT view_name, feature, view_name || ':' || feature AS feature_ref,
       replace(lower(min(split_part(cell, ':', 1))), 'varchar', 'string') AS feature_type,
       feature IN (SELECT feature FROM feature_values) AS in_service,
       count(*) AS row_count, count(*) FILTER (cell LIKE '%:true') AS null_count
FROM (SELECT 'account_static' AS view_name, * FROM static_cells UNION ALL SELECT 'account_monthly', * FROM monthly_cells)
WHERE feature NOT IN ('account_id', 'account_open_date', 'reference_month')
GROUP BY view_name, feature
