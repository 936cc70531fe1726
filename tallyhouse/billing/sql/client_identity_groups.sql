-- Each company's group, found by passing every code on to all larger codes within reach.
WITH RECURSIVE written AS (
    SELECT codigoempresa, regexp_extract(observacaosegmento, '(?s)CNPJ:(.*)', 1) AS typed
    FROM empresasegmento
    UNION ALL
    SELECT codigofolha, cnpj FROM view_empresas
), held AS (
    SELECT DISTINCT codigoempresa, regexp_replace(typed, '[ ./-]', '', 'g') AS tax_id
    FROM written
    SEMI JOIN empresa USING (codigoempresa)
    WHERE regexp_full_match(tax_id, '[0-9]{14}')
), reach AS (
    SELECT codigoempresa, codigoempresa AS origin FROM empresa
    UNION
    SELECT other.codigoempresa, origin
    FROM (SELECT DISTINCT origin, tax_id FROM reach JOIN held USING (codigoempresa))
    JOIN held AS other USING (tax_id)
    WHERE other.codigoempresa > origin
)
SELECT codigoempresa, min(origin) AS grupo, count(*) OVER (PARTITION BY min(origin)) AS tamanho
FROM reach
GROUP BY codigoempresa
