-- The series that get a forecast for February, with their history and what was spent.
-- uses: ledger_entries
SELECT
    id_condominio, grupo,
    count(DISTINCT mes) FILTER (mes < DATE '2023-02-01') AS meses,
    coalesce(sum(amount) FILTER (mes = DATE '2023-01-01'), 0) AS anterior,
    coalesce(sum(amount) FILTER (mes = DATE '2023-02-01'), 0) AS realizado
FROM ledger_entries
WHERE grupo IS NOT NULL
GROUP BY id_condominio, grupo
HAVING meses >= 6
