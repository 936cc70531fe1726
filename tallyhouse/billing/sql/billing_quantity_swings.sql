-- The contracts whose quantity at least doubled or halved from January to February.
-- uses: billing_facts
WITH compared AS (
    SELECT
        empresa, cliente, contrato, cnpj,
        coalesce(max(folhas_apuradas) FILTER (data_inicial_folha = '2023-01-01'), 0) AS january,
        coalesce(max(folhas_apuradas) FILTER (data_inicial_folha = '2023-02-01'), 0) AS february
    FROM billing_facts
    GROUP BY ALL
)
SELECT * RENAME (january AS folhas_antes, february AS folhas_depois)
FROM compared
WHERE january <> february AND (january >= 2 * february OR february >= 2 * january)
