-- The employees of a month who were in no extract up to the one that the month was billed from.
-- uses: dim_pay_period
WITH employees AS (
    SELECT
        codigoempresa, datainicialfolha AS mes, codigofunccontr,
        bool_or(funcpercalculo.data_execucao < datainicialfolha + INTERVAL 2 MONTH) AS in_time
    FROM funcpercalculo
    JOIN dim_pay_period USING (codigoempresa, codigopercalculo)
    WHERE codigofunccontr IS NOT NULL AND day(datainicialfolha) = 1
    GROUP BY ALL
)
SELECT
    codigoempresa, mes,
    count(*) FILTER (in_time) AS faturados, count(*) FILTER (NOT in_time) AS atrasados
FROM employees
WHERE mes + INTERVAL 2 MONTH > (SELECT min(data_execucao) FROM funcpercalculo)
GROUP BY codigoempresa, mes
HAVING atrasados > 0
