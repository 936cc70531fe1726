-- Null, empty, valid and invalid values per property and column.
-- uses: screened_lines
WITH checked AS (
    SELECT
        id_condominio,
        unnest(['data', 'idplanocontas', 'conta', 'valor']) AS coluna,
        unnest([data, idplanocontas, conta, valor]) AS written,
        unnest([
            day IS NOT NULL,
            chart IS NOT NULL,
            list_count(levels) = len([piece FOR piece IN pieces IF piece <> '']),
            amount IS NOT NULL
        ]) AS converts
    FROM screened_lines
    WHERE run = 'earlier'
)
SELECT
    id_condominio, coluna,
    count(*) FILTER (written IS NULL) AS nulos,
    count(*) FILTER (written = '') AS vazios,
    count(*) FILTER (written <> '' AND converts) AS validos,
    count(*) FILTER (written <> '' AND NOT converts) AS invalidos
FROM checked
GROUP BY ALL
