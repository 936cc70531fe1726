-- The placements of employees, named and typed by position.
SELECT
    TRY_CAST(trim(regexp_extract(campos[1], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigoempresa,
    TRY_CAST(trim(regexp_extract(campos[2], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigofunccontr,
    TRY_CAST(regexp_extract(campos[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS datatransf,
    TRY_CAST(trim(regexp_extract(campos[4], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigoestab,
    campos[5] AS classiforgan,
    campos[6] AS livroreg,
    campos[7] AS folhalivroreg,
    campos[8] AS fichareg,
    TRY_CAST(regexp_extract(campos[9], '^[0-9-]{10} [0-9:]{8}$') AS TIMESTAMP) AS datahoracadast,
    TRY_CAST(trim(regexp_extract(campos[10], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigomotivo,
    campos[11] AS tipoadmrais,
    campos[12] AS tipoadmcaged,
    campos[13] AS tipoafastsefip,
    campos[14] AS tipoafastrais,
    campos[15] AS tipoafastcaged,
    campos[16] AS tipoadm,
    campos[17] AS tipotransf,
    campos[18] AS indicatadm,
    campos[19] AS numeroprocesso,
    campos[20] AS tipoalteracaoesocial
FROM folha_cadastros
WHERE tabela = 'funclocal' AND len(campos) >= 20
