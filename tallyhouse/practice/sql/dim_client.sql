-- The clients, with the service start as a date and the flags as numbers.
SELECT
    idempresa AS id_empresa, codigofolha AS codigo_folha, razaosocial AS razao_social, cnpj,
    idcnae AS id_cnae,
    TRY_CAST(
        regexp_extract(inicioprestacaoservicos, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9:.]+)?$', 1)
        AS DATE
    ) AS inicio_prestacao_servicos,
    CAST(coalesce(ematriz, false) AS INTEGER) AS matriz,
    inscricaoestadual AS inscricao_estadual,
    CAST(coalesce(statusativa, false) AS INTEGER) AS status_ativa,
    idregime AS id_regime
FROM view_empresas
