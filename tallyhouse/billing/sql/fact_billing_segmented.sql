-- The second tenant's facts of the billing month.
-- uses: billing_facts
SELECT * FROM billing_facts WHERE empresa = 'tenant_b' AND data_inicial_folha = DATE '2023-02-01'
