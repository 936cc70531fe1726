-- Each payslip as in the earliest extract that holds it, and every row with a null in its key.
SELECT *
FROM funcpercalculo
QUALIFY codigoempresa IS NULL OR codigopercalculo IS NULL OR codigofunccontr IS NULL
    OR data_execucao = min(data_execucao) OVER (
        PARTITION BY codigoempresa, codigopercalculo, codigofunccontr
    )
