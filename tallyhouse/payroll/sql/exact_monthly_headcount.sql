-- The true headcounts that the sketches estimate.
SELECT
    CAST(date_trunc('month', datapgtofolha) AS DATE) AS mes, codigosind, count(*) AS linhas,
    count(DISTINCT (codigoempresa, codigofunccontr)) AS empregados
FROM funcpercalculo
WHERE codigoempresa IS NOT NULL AND codigofunccontr IS NOT NULL
    AND codigosind IS NOT NULL AND datapgtofolha IS NOT NULL
GROUP BY CUBE (mes, codigosind)
