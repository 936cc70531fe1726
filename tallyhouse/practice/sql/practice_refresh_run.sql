-- The size of every table that the refresh writes.
-- uses: dim_client, dim_tax_regime, bridge_client_trait, dim_trait_group
-- uses: dim_trait, dim_department, bridge_client_service, dim_service
SELECT 'view_empresas' AS tabela, 'staging' AS camada, count(*) AS linhas FROM view_empresas
UNION ALL
SELECT 'view_empresas_' || name, 'staging', count(visao)
FROM (VALUES ('caracteristicas'), ('servicos'), ('responsaveis')) AS names(name)
LEFT JOIN view_empresas_vinculos ON visao = name
GROUP BY name
UNION ALL SELECT 'dim_client', 'warehouse', count(*) FROM dim_client
UNION ALL SELECT 'dim_tax_regime', 'warehouse', count(*) FROM dim_tax_regime
UNION ALL SELECT 'bridge_client_trait', 'warehouse', count(*) FROM bridge_client_trait
UNION ALL SELECT 'dim_trait_group', 'warehouse', count(*) FROM dim_trait_group
UNION ALL SELECT 'dim_trait', 'warehouse', count(*) FROM dim_trait
UNION ALL SELECT 'dim_department', 'warehouse', count(*) FROM dim_department
UNION ALL SELECT 'bridge_client_service', 'warehouse', count(*) FROM bridge_client_service
UNION ALL SELECT 'dim_service', 'warehouse', count(*) FROM dim_service
