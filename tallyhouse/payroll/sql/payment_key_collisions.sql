-- The companies and months with fewer distinct payment texts than payments.
SELECT
    codigoempresa, compet,
    count(DISTINCT (codigoterc, seq)) AS pagamentos,
    count(DISTINCT concat(codigoterc, seq)) AS contados,
    pagamentos - contados AS perdidos
FROM terceiropgto
WHERE codigoempresa IS NOT NULL AND compet IS NOT NULL
    AND codigoterc IS NOT NULL AND seq IS NOT NULL
GROUP BY codigoempresa, compet
HAVING perdidos > 0
