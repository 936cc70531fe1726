-- Each period as in the earliest extract that holds it, and every row with a null in its key.
SELECT * REPLACE (TRY_CAST(codigosinddissidioemp AS INTEGER) AS codigosinddissidioemp)
FROM periodocalculo
QUALIFY codigoempresa IS NULL OR codigopercalculo IS NULL
    OR data_execucao = min(data_execucao) OVER (PARTITION BY codigoempresa, codigopercalculo)
