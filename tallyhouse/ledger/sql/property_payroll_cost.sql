-- Staff expense against the employees paid by the companies that share the property's tax id.
-- uses: ledger_entries
WITH links AS (
    SELECT DISTINCT id_condominio_cond AS id_condominio, codigofolha AS codigoempresa
    FROM st_condominio
    JOIN view_empresas
        ON ltrim(regexp_replace(st_cpf_cond, '[^0-9]', '', 'g'), '0')
        = nullif(ltrim(regexp_replace(cnpj, '[^0-9]', '', 'g'), '0'), '')
    WHERE codigofolha IS NOT NULL
), paid AS (
    SELECT
        id_condominio, CAST(date_trunc('month', datapgtofolha) AS DATE) AS mes,
        count(DISTINCT (codigoempresa, codigofunccontr)) AS people
    FROM links
    JOIN funcpercalculo USING (codigoempresa)
    WHERE data_execucao = DATE '2023-03-18' AND codigofunccontr IS NOT NULL
    GROUP BY ALL
), spent AS (
    SELECT id_condominio, mes, sum(amount) AS despesa_pessoal
    FROM ledger_entries
    WHERE conta IN ('2.1', '2.01')
    GROUP BY ALL
)
SELECT
    id_condominio, mes, despesa_pessoal, empresas, coalesce(people, 0) AS empregados,
    CAST(despesa_pessoal AS DOUBLE) / people AS custo_medio
FROM spent
JOIN (SELECT id_condominio, count(*) AS empresas FROM links GROUP BY ALL) USING (id_condominio)
LEFT JOIN paid USING (id_condominio, mes)
