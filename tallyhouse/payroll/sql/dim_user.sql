-- The payroll users, named and typed by position.
SELECT
    TRY_CAST(trim(regexp_extract(campos[1], '^ *[+-]?[0-9]+ *$')) AS BIGINT) AS codigousuario,
    campos[2] AS nomeusuario,
    campos[3] AS nomeusuariocompl,
    campos[4] AS senhausuario,
    campos[5] AS tempotolerancia,
    campos[6] AS horadiaria,
    TRY_CAST(
        trim(regexp_extract(campos[7], '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$'))
        AS DECIMAL(14, 2)
    ) AS custohora,
    campos[8] AS nivelusuario,
    campos[9] AS formaavisoagenda,
    TRY_CAST(regexp_extract(campos[10], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
        AS databaixausuario,
    campos[11] AS emailusuario,
    campos[12] AS filtroempresa,
    campos[13] AS perfiltarefas,
    campos[14] AS edocconsultardocsrecebidos,
    campos[15] AS edocintervconsultas,
    campos[16] AS edocauth,
    TRY_CAST(regexp_extract(campos[17], '^[0-9-]{10} [0-9:]{8}$') AS TIMESTAMP)
        AS edocdatahoraultimaconsulta,
    TRY_CAST(regexp_extract(campos[18], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS dataalteracao,
    campos[19] AS habilitarchatonline,
    CASE
        WHEN NOT starts_with(campos[20], '\x') THEN encode(campos[20])
        WHEN regexp_full_match(campos[20][3:], '([0-9a-fA-F]{2})*') THEN unhex(campos[20][3:])
    END AS fotousuario,
    campos[21] AS statussinczen,
    campos[22] AS aceitetermo
FROM folha_cadastros
WHERE tabela = 'usuario' AND len(campos) >= 22
