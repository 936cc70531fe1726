-- What the minimums add, per tenant and segment.
-- uses: billing_units
SELECT
    empresa, segmento, count(*) AS unidades,
    CAST(sum(employees) AS BIGINT) AS empregados,
    CAST(sum(payments) AS BIGINT) AS pagamentos,
    CAST(sum(billed) AS BIGINT) AS folhas_apuradas,
    CAST(sum(billed - employees - payments) AS BIGINT) AS acrescimo,
    count(*) FILTER (billed > employees + payments) AS unidades_no_minimo
FROM billing_units
WHERE mes = DATE '2023-02-01'
GROUP BY ALL
