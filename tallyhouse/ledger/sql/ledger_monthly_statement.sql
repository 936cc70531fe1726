-- Revenue, expense, result and balance for every month between a property's first and last.
-- uses: ledger_entries
WITH classes AS (
    FROM ledger_entries WHERE conta IN ('1', '2')
), spans AS (
    SELECT id_condominio, generate_series(min(mes), max(mes), INTERVAL 1 MONTH) AS months
    FROM classes
    GROUP BY id_condominio
), totals AS (
    SELECT
        id_condominio, mes,
        coalesce(sum(amount) FILTER (conta = '1'), 0) AS receita,
        coalesce(sum(amount) FILTER (conta = '2'), 0) AS despesa
    FROM (SELECT id_condominio, CAST(unnest(months) AS DATE) AS mes FROM spans)
    LEFT JOIN classes USING (id_condominio, mes)
    GROUP BY ALL
)
SELECT
    *,
    receita - despesa AS resultado,
    sum(receita - despesa) OVER (PARTITION BY id_condominio ORDER BY mes) AS saldo
FROM totals
