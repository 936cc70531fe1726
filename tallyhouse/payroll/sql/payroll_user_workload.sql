-- Payslips, recalculations and companies per user and month of entry.
-- uses: dim_user
WITH entered AS (
    SELECT *, (codigoempresa, codigopercalculo, codigofunccontr) AS payslip
    FROM funcpercalculo
    WHERE data_execucao = DATE '2023-03-18' AND datahoralcto IS NOT NULL
        AND codigoempresa IS NOT NULL AND codigopercalculo IS NOT NULL
        AND codigofunccontr IS NOT NULL
)
SELECT
    codigousuario, CAST(date_trunc('month', datahoralcto) AS DATE) AS mes,
    min(nomeusuario) AS nomeusuario,
    count(DISTINCT payslip) AS folhas,
    count(DISTINCT payslip) FILTER (seqcalculo > 1) AS recalculadas,
    count(DISTINCT codigoempresa) AS empresas
FROM entered
LEFT JOIN dim_user USING (codigousuario)
GROUP BY ALL
