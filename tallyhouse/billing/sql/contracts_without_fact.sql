-- The contracts with payslip items that no fact matched.
-- uses: contract_details, contract_items, contract_match
SELECT
    empresa, chave, contract ->> '$.cabecalho.cNumCtr' AS contrato, count(*) AS itens,
    CAST(coalesce(sum(quantity), 0) AS DECIMAL(24, 2)) AS quantidade
FROM contract_details
JOIN contract_items USING (empresa, chave)
ANTI JOIN (SELECT empresa, CAST(id_contrato AS VARCHAR) AS chave FROM contract_match)
    USING (empresa, chave)
WHERE bills_payslips
GROUP BY ALL
