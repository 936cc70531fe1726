-- Every use of a tax regime, trait or service, with the description that it has there.
SELECT 'regime' AS dimensao, idregime AS id, regimedescricao AS descricao FROM view_empresas
UNION ALL
SELECT 'caracteristica', idcaracteristica, caracteristica
FROM view_empresas_vinculos WHERE visao = 'caracteristicas'
UNION ALL
SELECT 'servico', idservico, servico FROM view_empresas_vinculos WHERE visao = 'servicos'
