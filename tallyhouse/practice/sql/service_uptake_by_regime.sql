-- The share of each regime's active clients who take each service.
WITH services AS (
    FROM view_empresas_vinculos WHERE visao = 'servicos' AND idservico IS NOT NULL
)
SELECT
    idregime AS id_regime, idservico AS id_servico, count(*) AS clientes,
    count(ativo) AS contratantes, count(ativo) / count(*) AS adesao
FROM (SELECT DISTINCT idempresa, idregime FROM view_empresas WHERE statusativa)
CROSS JOIN (SELECT DISTINCT idservico FROM services)
LEFT JOIN (SELECT DISTINCT idempresa, idservico, ativo FROM services WHERE ativo)
    USING (idempresa, idservico)
GROUP BY ALL
