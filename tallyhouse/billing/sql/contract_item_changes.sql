-- Every item of the contracts to update, before and after.
-- uses: outbox_contracts, contract_items
SELECT
    empresa, id_contrato, CAST(place AS INTEGER) AS posicao, service AS cod_servico,
    TRY_CAST(quantity AS DECIMAL(14, 2)) AS quant_antes,
    CAST(CASE WHEN bills_payslips THEN folhas ELSE quant_antes END AS DECIMAL(14, 2))
        AS quant_depois,
    price AS valor_unitario,
    CAST(CAST(quant_depois - quant_antes AS DECIMAL(20, 2)) * price AS DECIMAL(30, 4)) AS diferenca
FROM outbox_contracts
JOIN contract_items USING (empresa, chave)
