-- Every item of the latest detail of each contract, and whether it bills payslips.
-- uses: contract_details, service_code_lookup
WITH itemised AS (
    SELECT *, json_extract(contract, '$.itensContrato[*]') AS items FROM contract_details
), items AS (
    SELECT empresa, chave, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS place
    FROM itemised
)
SELECT
    empresa, chave, item, place,
    TRY_CAST(CAST(item -> '$.itemCabecalho.codServico' AS VARCHAR) AS BIGINT) AS service,
    TRY_CAST(CAST(item -> '$.itemCabecalho.quant' AS VARCHAR) AS DECIMAL(38, 10)) AS quantity,
    TRY_CAST(CAST(item -> '$.itemCabecalho.valorUnit' AS VARCHAR) AS DECIMAL(14, 2)) AS price,
    coalesce(service = id_servico, false) AS bills_payslips
FROM items
LEFT JOIN (FROM service_code_lookup WHERE codigo = 'FOLHA') USING (empresa)
