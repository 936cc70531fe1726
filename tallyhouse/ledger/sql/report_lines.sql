-- The staged lines of the latest answers, beside the request that each came from.
-- uses: report_objects
SELECT
    id_condominio AS asked_id,
    dia AS asked_day,
    CASE WHEN place = 1 THEN id_condominio END AS id_condominio,
    CASE WHEN place = 1 THEN strftime(dia, '%Y-%m-%d') ELSE line ->> 'data' END AS data,
    line ->> 'idplanocontas' AS idplanocontas,
    line ->> 'conta' AS conta,
    line ->> 'descricao' AS descricao,
    line ->> 'valor' AS valor
FROM report_objects
WHERE latest
