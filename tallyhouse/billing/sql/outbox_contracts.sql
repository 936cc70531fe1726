-- The contracts that one fact matched and that have a payslip item, without their documents.
-- uses: contract_match, contract_items
WITH sole AS (
    SELECT empresa, id_contrato, CAST(id_contrato AS VARCHAR) AS chave, folhas_apuradas AS folhas
    FROM contract_match
    WHERE etapa = 'matched'
    QUALIFY count(*) OVER (PARTITION BY empresa, id_contrato) = 1
)
SELECT
    empresa, id_contrato, chave, folhas, count(*) AS itens,
    count(*) FILTER (bills_payslips) AS itens_alterados
FROM sole
JOIN contract_items USING (empresa, chave)
GROUP BY ALL
HAVING itens_alterados > 0
