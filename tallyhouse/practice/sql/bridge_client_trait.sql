-- Each trait of each client, with its group.
-- uses: coded_traits
SELECT
    idempresa AS id_empresa, idcaracteristica AS id_caracteristica, code AS id_grupo_caracteristica
FROM coded_traits
