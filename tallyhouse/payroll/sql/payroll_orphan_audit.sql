-- Per table, the rows with a null key and those whose key has no parent.
WITH children AS (
    SELECT 'empresasegmento' AS tabela, CAST(codigoempresa AS VARCHAR) AS link FROM empresasegmento
    UNION ALL SELECT 'periodocalculo', codigoempresa FROM periodocalculo
    UNION ALL SELECT 'terceiropgto', codigoempresa FROM terceiropgto
    UNION ALL SELECT 'view_empresas', codigofolha FROM view_empresas
    UNION ALL
    SELECT 'funcpercalculo', codigoempresa || '/' || codigopercalculo || '/' || data_execucao
    FROM funcpercalculo
), parents AS (
    SELECT CAST(codigoempresa AS VARCHAR) AS parent FROM empresa
    UNION
    SELECT codigoempresa || '/' || codigopercalculo || '/' || data_execucao FROM periodocalculo
), names AS (
    SELECT unnest(
        ['empresasegmento', 'periodocalculo', 'terceiropgto', 'view_empresas', 'funcpercalculo']
    ) AS name
)
SELECT
    name AS tabela,
    count(children.tabela) AS linhas,
    count(children.tabela) - count(link) AS chave_nula,
    count(link) FILTER (parent IS NULL) AS orfas,
    count(DISTINCT link) FILTER (parent IS NULL) AS chaves_orfas
FROM names
LEFT JOIN children ON children.tabela = name
LEFT JOIN parents ON parent = link
GROUP BY name
