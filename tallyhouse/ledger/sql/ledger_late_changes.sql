-- The daily account totals that differ between the staged lines and the newer reports.
-- uses: ledger_entries, parsed_reports, report_lines
WITH earlier AS (
    SELECT id_condominio, dia, conta, sum(amount) AS valor_antes FROM ledger_entries GROUP BY ALL
), typed AS (
    SELECT
        id_condominio, asked_day AS dia, conta,
        TRY_CAST(
            trim(regexp_extract(valor, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
            AS DECIMAL(38, 10)
        ) AS amount
    FROM report_lines
), later AS (
    SELECT id_condominio, dia, conta, sum(amount) AS valor_depois FROM typed GROUP BY ALL
)
SELECT
    id_condominio, dia, conta, valor_antes, valor_depois,
    CASE
        WHEN valor_antes IS NULL THEN 'added'
        WHEN valor_depois IS NULL THEN 'removed'
        ELSE 'changed'
    END AS mudanca,
    dia >= DATE '2023-01-19' AS recarregada
FROM earlier
FULL JOIN later USING (id_condominio, dia, conta)
JOIN parsed_reports USING (id_condominio, dia)
WHERE latest AND inner_lists IS NOT NULL AND conta IS NOT NULL
    AND dia BETWEEN DATE '2023-01-01' AND DATE '2023-03-12'
    AND valor_antes IS DISTINCT FROM valor_depois
