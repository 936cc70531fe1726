-- Employees paid per company and month, against those paid the month before.
WITH paid AS (
    SELECT DISTINCT codigoempresa, codigofunccontr, datainicialfolha AS mes, true AS paid_now
    FROM funcpercalculo
    JOIN periodocalculo USING (codigoempresa, codigopercalculo, data_execucao)
    WHERE data_execucao = DATE '2023-03-18' AND day(datainicialfolha) = 1
        AND codigofunccontr IS NOT NULL
), carried AS (
    SELECT
        codigoempresa, codigofunccontr, CAST(mes + INTERVAL 1 MONTH AS DATE) AS mes,
        true AS paid_before
    FROM paid
)
SELECT
    codigoempresa, mes,
    count(paid_now) AS empregados,
    count(*) FILTER (paid_before IS NULL) AS entradas,
    count(*) FILTER (paid_now IS NULL) AS saidas
FROM paid
FULL JOIN carried USING (codigoempresa, codigofunccontr, mes)
WHERE mes BETWEEN DATE '2022-04-01' AND DATE '2023-02-01'
GROUP BY ALL
