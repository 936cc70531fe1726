-- Lines, total and last day per property, month and expense group.
-- uses: ledger_entries
SELECT id_condominio, mes, grupo, count(*) AS linhas, sum(amount) AS total, max(dia) AS ultimo_dia
FROM ledger_entries
WHERE grupo IS NOT NULL
GROUP BY ALL
