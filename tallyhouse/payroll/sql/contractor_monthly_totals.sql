-- Contractor payments per company and month, each payment by its greatest row.
-- uses: dim_contractor_payment
WITH payments AS (
    SELECT DISTINCT ON (codigoempresa, codigoterc, compet, seq) *
    FROM dim_contractor_payment
    WHERE codigoempresa IS NOT NULL AND codigoterc IS NOT NULL
        AND compet IS NOT NULL AND seq IS NOT NULL
    ORDER BY valororigemgps DESC NULLS LAST, percgps DESC NULLS LAST
), charged AS (
    SELECT *, round(CAST(valororigemgps AS DECIMAL(24, 2)) * percgps * 0.01, 2) AS due FROM payments
)
SELECT
    codigoempresa, CAST(date_trunc('month', compet) AS DATE) AS mes,
    count(DISTINCT codigoterc) AS terceiros, count(*) AS pagamentos,
    CAST(coalesce(sum(valororigemgps), 0) AS DECIMAL(24, 2)) AS valor,
    CAST(coalesce(sum(due), 0) AS DECIMAL(24, 2)) AS contribuicao
FROM charged
GROUP BY ALL
