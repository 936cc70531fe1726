-- Each client's traits, active services, departments and employees paid in February.
WITH clients AS (
    SELECT
        idempresa AS id_empresa, coalesce(bool_or(statusativa), false) AS ativa,
        min(codigofolha) AS codigo_folha
    FROM view_empresas
    GROUP BY idempresa
)
SELECT
    *,
    (
        SELECT count(DISTINCT idcaracteristica) FROM view_empresas_vinculos
        WHERE idempresa = id_empresa AND visao = 'caracteristicas'
    ) AS caracteristicas,
    (
        SELECT count(DISTINCT idservico) FROM view_empresas_vinculos
        WHERE idempresa = id_empresa AND visao = 'servicos' AND ativo
    ) AS servicos_ativos,
    (
        SELECT count(DISTINCT departamento) FROM view_empresas_vinculos
        WHERE idempresa = id_empresa AND visao = 'responsaveis'
    ) AS departamentos,
    (
        SELECT count(DISTINCT codigofunccontr) FROM funcpercalculo
        WHERE codigoempresa = codigo_folha AND data_execucao = DATE '2023-03-18'
            AND strftime(datapgtofolha, '%Y-%m') = '2023-02'
    ) AS empregados
FROM clients
