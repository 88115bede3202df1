-- uses: chronological_split, account_catalog
WITH entries AS (
    SELECT event_timestamp AS shown, split, TRUE AS has_actual, row_count AS n_accounts FROM chronological_split
    UNION ALL
    SELECT max(event_timestamp) + 1, NULL, FALSE, (SELECT count(*) FROM account_catalog) FROM chronological_split
),
named AS (
    SELECT *, string_split('jan fev mar abr mai jun jul ago set out nov dez', ' ')[month(shown)] || '/' || year(shown) AS name
    FROM entries
)
SELECT row_number() OVER (ORDER BY shown DESC) AS position, IF(has_actual, shown, NULL) AS reference_month,
       IF(has_actual, name, 'Mais recente (' || name || ')') AS label, split, has_actual, n_accounts
FROM named
