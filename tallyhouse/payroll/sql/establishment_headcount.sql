-- Employees paid per establishment and month, by their placement on pay day.
-- uses: dim_employee_location, dim_establishment
WITH pay_days AS (
    SELECT DISTINCT codigoempresa, codigofunccontr, datapgtofolha
    FROM funcpercalculo
    WHERE data_execucao = DATE '2023-03-18' AND codigoempresa IS NOT NULL
        AND codigofunccontr IS NOT NULL AND datapgtofolha IS NOT NULL
), placed AS (
    SELECT
        codigoempresa, codigofunccontr, datapgtofolha,
        first(codigoestab ORDER BY datatransf DESC, codigoestab DESC NULLS LAST)
            FILTER (datatransf <= datapgtofolha) AS codigoestab
    FROM pay_days
    LEFT JOIN dim_employee_location USING (codigoempresa, codigofunccontr)
    GROUP BY ALL
)
SELECT
    codigoempresa, codigoestab, CAST(date_trunc('month', datapgtofolha) AS DATE) AS mes,
    min(inscrfederal) AS inscrfederal, count(DISTINCT codigofunccontr) AS empregados
FROM placed
LEFT JOIN dim_establishment USING (codigoempresa, codigoestab)
GROUP BY ALL
