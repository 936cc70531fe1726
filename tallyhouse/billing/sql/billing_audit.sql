-- The audit rows of the monthly run, without their free-text explanation.
-- uses: contract_match, fact_candidates, service_code_lookup, billing_send_restart
WITH audited AS (
    SELECT
        empresa, cnpj, contrato, folhas_apuradas,
        CASE
            WHEN id_servico IS NULL THEN 'lookup_service'
            WHEN etapa <> 'matched' THEN etapa
            WHEN count(*) OVER (PARTITION BY empresa, id_contrato) > 1 THEN 'conflict'
            WHEN aceito IS NULL THEN 'match_item'
            WHEN NOT aceito THEN 'upsert'
        END AS failed_at
    FROM contract_match
    LEFT JOIN (FROM service_code_lookup WHERE codigo = 'FOLHA') USING (empresa)
    LEFT JOIN billing_send_restart USING (empresa, id_contrato)
    UNION ALL
    SELECT empresa, cnpj, listed_number, NULL, 'get_contract'
    FROM fact_candidates
    WHERE place IS NOT NULL AND NOT fetched
)
SELECT
    empresa, cnpj AS cnpj_cpf, contrato, folhas_apuradas AS folhas,
    CASE WHEN failed_at IS NULL THEN 'updated' ELSE 'failed' END AS status, failed_at AS etapa
FROM audited
