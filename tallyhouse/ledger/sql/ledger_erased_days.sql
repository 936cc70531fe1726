-- The stored days of the reload window that no usable report would replace.
-- uses: fact_ledger, ledger_report_fetch
SELECT
    id_condominio, dia, coalesce(resultado, 'unlisted') AS motivo, count(*) AS linhas,
    coalesce(sum(valor) FILTER (id_conta = '1'), 0)::DECIMAL(38, 10) AS receita,
    coalesce(sum(valor) FILTER (id_conta = '2'), 0)::DECIMAL(38, 10) AS despesa
FROM (SELECT *, data::DATE AS dia FROM fact_ledger WHERE id_condominio IS NOT NULL)
LEFT JOIN ledger_report_fetch USING (id_condominio, dia)
WHERE dia BETWEEN DATE '2023-01-19' AND DATE '2023-03-19'
    AND coalesce(resultado, 'unlisted') NOT IN ('ok', 'empty')
GROUP BY ALL
