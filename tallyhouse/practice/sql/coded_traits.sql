-- The traits whose group is null or starts with a 16-bit number, with that number and the rest.
SELECT
    idempresa, idcaracteristica,
    TRY_CAST(regexp_extract(grupocaracteristica, '^ *([+-]?[0-9]+) *(\.|$)', 1) AS SMALLINT)
        AS code,
    trim(regexp_replace(grupocaracteristica, '^[^.]*\.', ''), ' ') AS label
FROM view_empresas_vinculos
WHERE visao = 'caracteristicas' AND (grupocaracteristica IS NULL OR code IS NOT NULL)
