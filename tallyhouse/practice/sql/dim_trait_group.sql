-- The trait groups of each client.
-- uses: coded_traits
SELECT DISTINCT code AS id, idempresa AS id_empresa, label AS descricao FROM coded_traits
