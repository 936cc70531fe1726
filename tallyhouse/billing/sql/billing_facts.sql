-- Both tenants' facts for twelve months.
-- uses: billing_units
SELECT
    empresa, DATE '2023-03-18' AS data_processamento, mes AS data_inicial_folha, cliente, contrato,
    cnpj, CAST(sum(billed) AS BIGINT) AS folhas_apuradas
FROM billing_units
WHERE billed > 0
GROUP BY ALL
