-- The billable employees per company and month.
-- uses: billable_employees
SELECT codigoempresa, mes, count(*) AS empregados
FROM billable_employees
WHERE day(mes) = 1
GROUP BY ALL
