-- The establishments, named and typed by position.
SELECT
    TRY_CAST(trim(regexp_extract(campos[1], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigoempresa,
    TRY_CAST(trim(regexp_extract(campos[2], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigoestab,
    TRY_CAST(regexp_extract(campos[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS datainicial,
    campos[4] AS nomeesta,
    campos[5] AS nomeestabcompleto,
    campos[6] AS nomefantasia,
    campos[7] AS apelidoestab,
    TRY_CAST(trim(regexp_extract(campos[8], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigotipolograd,
    campos[9] AS enderecoesta,
    campos[10] AS numenderesta,
    campos[11] AS complenderestab,
    campos[12] AS bairroenderestab,
    TRY_CAST(regexp_extract(campos[13], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS dataalterender,
    campos[14] AS siglaestado,
    TRY_CAST(trim(regexp_extract(campos[15], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigomunic,
    campos[16] AS cependerestab,
    campos[17] AS dddfone,
    campos[18] AS numerofone,
    campos[19] AS dddfax,
    campos[20] AS numerofax,
    campos[21] AS caixapostal,
    campos[22] AS siglaestadocxp,
    campos[23] AS cepcaixapostal,
    campos[24] AS emaildpo,
    campos[25] AS email,
    campos[26] AS paginainternet,
    TRY_CAST(regexp_extract(campos[27], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS datainicioativ,
    TRY_CAST(regexp_extract(campos[28], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS dataencerativ,
    campos[29] AS sociedadecontaparticipacao,
    campos[30] AS inscricaoscp,
    campos[31] AS tipoinscr,
    campos[32] AS inscrfederal,
    campos[33] AS cpfrespcno,
    campos[34] AS suframa,
    TRY_CAST(trim(regexp_extract(campos[35], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigonaturjurid,
    TRY_CAST(trim(regexp_extract(campos[36], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigoativfederal,
    campos[37] AS descrativfedestab,
    TRY_CAST(regexp_extract(campos[38], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
        AS dataalterativfed,
    campos[39] AS tiporegist,
    campos[40] AS numeroregist,
    TRY_CAST(regexp_extract(campos[41], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS dataregist,
    campos[42] AS observregist,
    campos[43] AS inscrestad,
    TRY_CAST(trim(regexp_extract(campos[44], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigoativestad,
    campos[45] AS descrativestestab,
    campos[46] AS inscrmunic,
    TRY_CAST(trim(regexp_extract(campos[47], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigoativmunic,
    campos[48] AS inscrimobiliaria,
    campos[49] AS especieestab,
    campos[50] AS inscrbancocentral,
    campos[51] AS inscrsusep,
    campos[52] AS descrativmunestab,
    campos[53] AS porteempresa,
    campos[54] AS inscrcvm,
    TRY_CAST(trim(regexp_extract(campos[55], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigotabferiado,
    TRY_CAST(
        trim(regexp_extract(campos[56], '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
        AS DECIMAL(14, 2)
    ) AS valornominalcotas,
    campos[57] AS caepf,
    campos[58] AS nomeauditor,
    campos[59] AS cvmauditor,
    campos[60] AS inscrfederalauditor,
    TRY_CAST(
        trim(regexp_extract(campos[61], '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
        AS DECIMAL(14, 2)
    ) AS capitalsocial,
    campos[62] AS inscrcaepf,
    campos[63] AS inscrfederalprodrural,
    TRY_CAST(trim(regexp_extract(campos[64], '^ *[+-]?[0-9]+ *$')) AS INTEGER)
        AS codigocategempresacliente,
    campos[65] AS certificado,
    campos[66] AS statussinczen,
    campos[67] AS tipoalteracaoesocial
FROM folha_cadastros
WHERE tabela = 'estab' AND len(campos) >= 67
