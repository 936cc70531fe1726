-- Twelve months of facts, with one tenant's month redone later and another's cleared.
-- uses: billing_facts
SELECT * REPLACE (
    CASE
        WHEN empresa = 'tenant_a' AND data_inicial_folha = DATE '2023-01-01' THEN DATE '2023-03-20'
        ELSE data_processamento
    END AS data_processamento
)
FROM billing_facts
WHERE NOT (empresa = 'tenant_b' AND data_inicial_folha = DATE '2022-03-01')
