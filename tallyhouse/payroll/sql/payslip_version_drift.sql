-- The payslips whose first version isn't the one in the latest extract.
WITH versions AS (
    SELECT codigoempresa, codigopercalculo, codigofunccontr, data_execucao, max(seqcalculo) AS seq
    FROM funcpercalculo
    WHERE codigoempresa IS NOT NULL AND codigopercalculo IS NOT NULL AND codigofunccontr IS NOT NULL
    GROUP BY ALL
), earliest AS (
    SELECT DISTINCT ON (codigoempresa, codigopercalculo, codigofunccontr) *
    FROM versions
    ORDER BY data_execucao
), latest AS (
    FROM versions WHERE data_execucao = (SELECT max(data_execucao) FROM funcpercalculo)
)
SELECT
    codigoempresa, codigopercalculo, codigofunccontr,
    earliest.data_execucao AS primeira_carga,
    earliest.seq AS versao_guardada,
    latest.seq AS versao_atual,
    CASE WHEN latest.data_execucao IS NULL THEN 'removed' ELSE 'recalculated' END AS situacao
FROM earliest
LEFT JOIN latest USING (codigoempresa, codigopercalculo, codigofunccontr)
WHERE latest.data_execucao IS NULL OR earliest.seq IS DISTINCT FROM latest.seq
