-- The employees of each company and period start, by the first version of each period.
-- uses: dim_pay_period
SELECT DISTINCT codigoempresa, datainicialfolha AS mes, codigofunccontr
FROM funcpercalculo
JOIN dim_pay_period USING (codigoempresa, codigopercalculo)
WHERE codigofunccontr IS NOT NULL
